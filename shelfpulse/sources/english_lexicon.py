"""Default sentiment lexicon of common English opinion words, used to score reviews."""

from shelfpulse.functions.polarity import Lexicon

# Adjectives by polarity. Derived adverbs get the same polarity.
_ADJECTIVES = {
    1.0: """amazing awesome breathtaking brilliant excellent exceptional extraordinary fabulous fantastic flawless
        incredible magnificent marvellous marvelous masterful outstanding perfect phenomenal splendid stunning
        superb terrific wonderful""",
    0.7: """beautiful captivating charming compelling delightful engrossing enjoyable exciting fascinating gorgeous
        great gripping hilarious impressive insightful inspiring lovely memorable remarkable riveting thrilling
        unforgettable""",
    0.5: """clever engaging entertaining fresh fun funny glad good happy helpful imaginative informative interesting
        intriguing moving nice pleasant powerful refreshing rewarding satisfying smart thoughtful touching useful
        valuable vivid witty worthwhile""",
    0.2: "believable clear convincing decent easy fair fine honest okay original readable rich solid strong warm",
    -0.2: "average dated dry forgettable odd shallow slow thin uneven unclear wordy",
    -0.5: """annoying bland clumsy confusing dull flat flawed frustrating inaccurate lame mediocre misleading
        overrated poor predictable pretentious repetitive sad silly sloppy tiresome unconvincing uninteresting
        unpleasant weak wrong""",
    -0.7: "bad boring disappointing irritating offensive painful pointless ridiculous stupid tedious ugly useless",
    -1.0: """abysmal appalling atrocious awful disgusting dreadful horrible horrid pathetic terrible unbearable
        unreadable worthless""",
}
# Verbs, nouns and irregular forms by polarity.
_OTHER_WORDS = {
    1.0: "best masterpiece",
    0.7: "adore adored favorite favourite gem love loved loves treasure",
    0.5: "better delight enjoy enjoyed liked pleased pleasure recommend recommended worth",
    -0.5: "avoid bored dislike disliked dragged failed fails flaws mess nonsense regret struggled worse",
    -0.7: "disappointed disappointment failure hate hated hates waste wasted",
    -1.0: "disaster garbage rubbish trash worst",
}
# Negators and intensifiers, keyed by the multiplier applied to the next word's polarity.
_MODIFIERS = {
    -0.5: "arent cant couldnt didnt doesnt dont hardly isnt never no not wasnt werent wont wouldnt",
    0.6: "fairly mildly rather slightly somewhat",
    1.3: "highly quite really so too truly very",
    1.6: "absolutely awfully completely extremely incredibly terribly totally utterly",
}


def default_lexicon() -> Lexicon:
    """Return the built-in sentiment lexicon."""
    adjectives, other_words, modifiers = (
        {word: value for value, words in table.items() for word in words.split()}
        for table in (_ADJECTIVES, _OTHER_WORDS, _MODIFIERS)
    )
    polarities = (
        {_to_adverb(word): value for word, value in adjectives.items()}
        | adjectives
        | other_words
    )
    return Lexicon(
        {word: value for word, value in polarities.items() if word not in modifiers},
        modifiers,
    )


def _to_adverb(adjective: str) -> str:
    suffix_rules = (("le", "ly"), ("y", "ily"), ("ic", "ically"), ("", "ly"))
    return next(
        adjective.removesuffix(old) + new
        for old, new in suffix_rules
        if adjective.endswith(old)
    )
