"""DuckDB reference queries for the reports in :mod:`shelfpulse.plans.scores`."""

from shelfpulse.plans.common_sql import (
    EXPORTED_REVIEWS,
    REVIEWS,
    SCORED,
    SHOWN_WORDS,
    is_word,
    label,
    snap_to_zero,
    statement,
    tokens,
    windowed,
)

_TOKENS = f"""
    tokens AS (
        SELECT * EXCLUDE (parts), unnest(parts) AS word, generate_subscripts(parts, 1) AS position
        FROM (SELECT * EXCLUDE (review), length(review) > 3 AS is_scorable, {tokens("review")} AS parts
              FROM reviews))"""

_MEANS = f"""
    means AS (
        SELECT window_start, book, count(*) AS reviews, avg(sentiment) AS avg_sentiment
        FROM {windowed("scored", 3)} WHERE book IS NOT NULL GROUP BY ALL)"""

SCORE_REVIEWS = statement(
    REVIEWS,
    SCORED,
    "SELECT message_id, book, sent_at, hits, sentiment::FLOAT AS sentiment FROM scored",
)

SCORE_REVIEWS_WITH_MODIFIERS = statement(
    REVIEWS,
    _TOKENS,
    """
    opinions AS (
        SELECT message_id, polarity,
               lag(if(kind IN ('negator', 'intensifier'), polarity, NULL))
                   OVER (PARTITION BY message_id ORDER BY position) AS factor
        FROM tokens LEFT JOIN sentiment_lexicon USING (word) QUALIFY kind = 'polar')""",
    """
    SELECT message_id, count(polarity)::INT AS hits, count(factor)::INT AS modified,
           coalesce(avg(if(factor IS NULL, polarity, greatest(-1, least(1, polarity * factor)))), 0)::FLOAT AS sentiment
    FROM reviews LEFT JOIN opinions USING (message_id) WHERE length(review) > 3 GROUP BY message_id""",
)

BOOK_SENTIMENT_WINDOWS = statement(REVIEWS, SCORED, _MEANS, "SELECT * FROM means")

BOOK_SENTIMENT_ROLLUP = statement(
    REVIEWS,
    SCORED,
    """
    SELECT grain, date_trunc(grain, sent_at) AS period_start, book,
           count(*) AS reviews, sum(sentiment) AS sum_sentiment, avg(sentiment) AS avg_sentiment
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM scored WHERE book IS NOT NULL) GROUP BY ALL""",
)

BOOK_SENTIMENT_RANKING = statement(
    REVIEWS,
    SCORED,
    """
    SELECT book, count(*) AS reviews, avg(sentiment) AS avg_sentiment,
           count(*) FILTER (sentiment >= 0.3::DOUBLE) AS positive_reviews,
           count(*) FILTER (sentiment < -0.3::DOUBLE) AS negative_reviews,
           row_number() OVER (ORDER BY avg(sentiment) DESC, count(*) DESC, book) AS place
    FROM scored WHERE book IS NOT NULL GROUP BY book HAVING count(*) >= 5""",
)

SENTIMENT_DROP_ALERTS = statement(
    REVIEWS,
    SCORED,
    _MEANS,
    """
    SELECT means.*, avg(sentiment) AS baseline
    FROM means JOIN scored ON scored.book = means.book AND sent_at < window_start
    WHERE means.reviews >= 2 GROUP BY ALL HAVING count(*) >= 5 AND baseline - avg_sentiment >= 0.3::DOUBLE""",
)

WORDS_BEHIND_NEGATIVE_WINDOWS = statement(
    REVIEWS,
    SCORED,
    SHOWN_WORDS,
    _MEANS,
    f"""
    SELECT window_start, book, avg_sentiment,
           (row_number() OVER (PARTITION BY window_start, book ORDER BY count(*) DESC, word))::INT AS place,
           word, count(*) AS word_count
    FROM means JOIN {windowed("words", 3)} USING (window_start, book)
    WHERE means.reviews >= 2 AND avg_sentiment < -0.3::DOUBLE AND message_id IN (SELECT message_id FROM scored)
    GROUP BY window_start, book, avg_sentiment, word QUALIFY place <= 5""",
)

TITLE_VARIANT_SENTIMENT = statement(
    REVIEWS,
    SCORED,
    r"""
    keyed AS (
        SELECT *, trim(regexp_replace(lower(book), '[\t-\r ]+', ' ', 'g'), ' ') AS title_key,
               count(*) OVER (PARTITION BY book) AS uses
        FROM scored)""",
    """
    SELECT title_key, first(book ORDER BY uses DESC, book) AS book, count(DISTINCT book) AS spellings,
           count(*) AS reviews, avg(sentiment) AS avg_sentiment
    FROM keyed WHERE title_key NOT IN ('', 'nan') GROUP BY title_key""",
)

SENTIMENT_VERSUS_STARS = statement(
    EXPORTED_REVIEWS,
    SCORED,
    f"""
    SELECT stars, {label("sentiment")} AS sentiment_label, count(*) AS reviews,
           count(*) / sum(count(*)) OVER (PARTITION BY stars) AS share, count(*) FILTER (hits = 0) AS without_hits
    FROM scored WHERE stars BETWEEN 1 AND 5 GROUP BY stars, sentiment_label""",
)

LEXICON_GAPS = statement(
    REVIEWS,
    _TOKENS,
    """
    marked AS (
        SELECT DISTINCT message_id, word, kind,
               count(*) FILTER (kind = 'polar') OVER (PARTITION BY message_id) = 0 AS is_blind
        FROM tokens LEFT JOIN sentiment_lexicon USING (word) WHERE is_scorable)""",
    f"""
    SELECT word, count(*) FILTER (is_blind) AS blind_reviews, count(*) AS reviews,
           blind_reviews / count(*) AS blind_share
    FROM marked WHERE kind IS NULL AND {is_word("word")} GROUP BY word HAVING blind_reviews >= 3""",
)

PROPAGATE_LEXICON = statement(
    EXPORTED_REVIEWS,
    _TOKENS,
    """
    ignored AS (SELECT word FROM stop_words UNION SELECT word FROM sentiment_lexicon WHERE kind <> 'polar'),
    joined AS (
        SELECT lag(word) OVER review AS a, lead(word) OVER review AS b
        FROM tokens WINDOW review AS (PARTITION BY row_id ORDER BY position) QUALIFY word = 'and' AND a <> b),
    links AS MATERIALIZED (
        SELECT word, other, polarity AS known, count(*) AS weight
        FROM (SELECT unnest([a, b]) AS word, unnest([b, a]) AS other FROM joined
              WHERE a NOT IN (FROM ignored) AND b NOT IN (FROM ignored))
        LEFT JOIN sentiment_lexicon USING (word) GROUP BY ALL),
    spread AS (
        SELECT 0 AS iteration, word, known, sum(weight)::BIGINT AS support, coalesce(known, 0) AS level
        FROM links GROUP BY word, known
        UNION ALL
        SELECT iteration + 1, links.word, links.known, sum(weight)::BIGINT,
               coalesce(links.known, sum(weight * level) / sum(weight))
        FROM spread JOIN links ON links.other = spread.word
        WHERE iteration < 10 GROUP BY iteration, links.word, links.known)""",
    f"SELECT word, support, {snap_to_zero('level')} AS polarity FROM spread WHERE iteration = 10 AND known IS NULL",
)

LEARN_WORD_POLARITY = statement(
    """
    reviews AS (
        SELECT row_id, stars > 3 AS is_positive, review_text AS review
        FROM review_rows WHERE length(review_text) > 3 AND stars IN (1, 2, 4, 5))""",
    _TOKENS,
    f"""
    counts AS (
        SELECT word, count(DISTINCT row_id) FILTER (is_positive) AS positive_reviews,
               count(DISTINCT row_id) FILTER (NOT is_positive) AS negative_reviews
        FROM tokens WHERE {is_word("word")} GROUP BY word HAVING count(DISTINCT row_id) >= 10),
    rates AS (
        SELECT *, (positive_reviews + 1) / (SELECT count(*) + 2 FROM reviews WHERE is_positive) AS p,
               (negative_reviews + 1) / (SELECT count(*) + 2 FROM reviews WHERE NOT is_positive) AS q
        FROM counts)""",
    """
    SELECT word, positive_reviews, negative_reviews, (p - q) / (p + q) AS polarity, lexicon_polarity
    FROM rates
    LEFT JOIN (SELECT word, polarity AS lexicon_polarity FROM sentiment_lexicon WHERE kind = 'polar') USING (word)""",
)

BOOK_ASPECT_SENTIMENT = statement(
    REVIEWS,
    f"""
    sentences AS MATERIALIZED (
        SELECT row_number() OVER () AS sentence_id, message_id, book, {tokens("sentence")} AS tokens
        FROM (SELECT *, unnest(regexp_split_to_array(review, '[.!?]')) AS sentence FROM reviews)
        WHERE length(review) > 3 AND book IS NOT NULL),
    means AS (
        SELECT sentence_id, avg(polarity) AS mean
        FROM (SELECT sentence_id, unnest(tokens) AS word FROM sentences)
        JOIN sentiment_lexicon USING (word) WHERE kind = 'polar' GROUP BY sentence_id),
    aspects AS (SELECT unnest(['plot', 'characters', 'writing', 'pacing', 'dialogue', 'ending']) AS aspect)""",
    """
    SELECT book, aspect, count(*) AS sentences, count(DISTINCT message_id) AS reviews,
           avg(coalesce(mean, 0)::FLOAT::DOUBLE) AS avg_sentiment
    FROM sentences JOIN aspects ON list_contains(tokens, aspect) LEFT JOIN means USING (sentence_id)
    GROUP BY ALL""",
)
