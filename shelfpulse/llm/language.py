"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al. (2017). Probabilities are calibrated on a held-out set, and
low-confidence or out-of-distribution texts are rejected.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    Ragged,
    lengths_to_offsets,
    sliced_udf,
    make_struct_array,
    sanitize_text,
    expand_struct,
)
from shelfpulse.llm.features import character_ngrams
from shelfpulse.llm.training import collect_features, labelled_sample

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 3, 4)
BUCKET_BITS = 18
DIMENSIONS = 16
SAMPLE_SIZE = 3000
# Train on excerpts of these lengths as well as the full text, so the model also handles short texts.
EXCERPT_LENGTHS = (12, 24, 48, 160)
STEPS = 60_000
LEARNING_RATE = 1.0
MAX_EPOCHS = 40
ERROR_TOLERANCE = 1e-4
CALIBRATION_STRIDE = 7
# Below 0.5, so that a text mixing two known languages is still accepted.
MIN_SCORE = 0.4

_LETTER = r"\p{L}"
_NGRAM_BAGS_SCHEMA = (
    "array<struct<buckets: array<int>, shares: array<float>, size: int>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Hash buckets not seen in training have a zero embedding.

    Logits are scaled by ``sharpness * n / (n + half_evidence)`` for a text of n subwords. A text is treated
    as an unknown language if the fraction of its subwords seen in training is below ``least_familiarity``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    least_familiarity: float = 0.0

    @cached_property
    def is_familiar(self) -> np.ndarray:
        return self.embeddings.any(axis=1)

    @cached_property
    def _factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-bucket lookup tables and the matrix that maps their means to logits.

        Averaging commutes with the output layer, which is cheaper to apply first when there are few languages.
        """
        if len(self.languages) < DIMENSIONS:
            return self.output.T @ self.embeddings.T, np.eye(len(self.languages))
        return np.ascontiguousarray(self.embeddings.T), self.output

    def probabilities(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * ngram_counts / (ngram_counts + self.half_evidence))[
                :, None
            ]
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        subwords = character_ngrams(texts, NGRAM_LENGTHS, BUCKET_BITS)
        buckets = subwords.values.astype(np.intp)

        def mean_pool(table: np.ndarray) -> np.ndarray:
            return (
                Ragged(table.take(buckets), subwords.offsets).sums(np.float64)
                / subwords.lengths
            )

        tables, output = self._factors
        probs = self.probabilities(
            np.column_stack([mean_pool(table) for table in tables]) @ output,
            subwords.lengths,
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        return make_struct_array(
            language=np.where(
                has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
            ),
            language_score=probs.max(axis=1) * has_letter,
            language_accepted=has_letter
            & (mean_pool(self.is_familiar) >= self.least_familiarity),
        )


def fit_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    sample_size: int = SAMPLE_SIZE,
    text_column: str = "text",
) -> LanguageModel | None:
    """Train a classifier on up to ``sample_size`` documents that have an id, a label and at least one letter.

    The sample is split evenly across languages; allow a few hundred rows for each. Returns ``None`` if
    no document qualifies.
    """
    sample = labelled_sample(docs, docs, label_column, sample_size, text_column)
    examples = collect_features(
        sample.where(F.col("text").rlike(_LETTER)),
        _build_ngram_bags,
        _NGRAM_BAGS_SCHEMA,
    )
    return _fit(examples) if examples.num_rows else None


def identify_language(
    docs: DataFrame,
    model: LanguageModel | None,
    least_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Classify each full text and add ``language``, ``language_score`` and ``language_accepted`` to ``docs``.

    The score is the calibrated probability of the most likely language, with ties broken alphabetically.
    ``language_accepted`` is false if the score is below ``least_score`` or the text is out of distribution.
    Texts that are null or have no letters get ``und`` with score 0 and are rejected, as are all texts
    when ``model`` is ``None``.

    Rows are scored independently, without a shuffle. Duplicate rows are preserved, empty input gives empty
    output, and other columns pass through unless they share a name with an output column.
    """
    if model is None:
        defaults = {
            "language": UNDETERMINED,
            "language_score": 0.0,
            "language_accepted": False,
        }
        return docs.withColumns(
            {name: F.lit(value) for name, value in defaults.items()}
        )
    schema = "language string, language_score double, language_accepted boolean"
    docs = expand_struct(
        docs,
        sliced_udf(docs.sparkSession, model.identify, schema)(
            sanitize_text(text_column)
        ),
    )
    return docs.withColumn(
        "language_accepted",
        docs.language_accepted & (docs.language_score >= least_score),
    )


def _build_ngram_bags(texts: pa.Array) -> pa.Array:
    """Return the distinct buckets, their relative frequencies and the subword count for each text and its excerpts."""
    segments = []
    for text in texts.to_pylist():
        segments.append(text)
        for index, length in enumerate(EXCERPT_LENGTHS, 1):
            start = (
                text.rfind(" ", 0, len(text) * index // (len(EXCERPT_LENGTHS) + 1)) + 1
            )
            segments.append(text[start : start + length])
    subwords = character_ngrams(pa.array(segments), NGRAM_LENGTHS, BUCKET_BITS)
    buckets, counts = zip(
        *(np.unique(row, return_counts=True) for row in subwords.rows()), strict=True
    )
    offsets = lengths_to_offsets([len(row) for row in buckets])
    bags = make_struct_array(
        buckets=Ragged(np.concatenate(buckets), offsets).to_lists(),
        shares=Ragged(
            np.concatenate([row / row.sum() for row in counts], dtype=np.float32),
            offsets,
        ).to_lists(),
        size=subwords.lengths.astype(np.int32),
    )
    return pa.ListArray.from_arrays(
        range(0, len(segments) + 1, len(EXCERPT_LENGTHS) + 1), bags
    )


@dataclass(frozen=True)
class _Example:
    language: int
    buckets: np.ndarray
    shares: np.ndarray
    size: int


def _fit(table: pa.Table) -> LanguageModel:
    """Split each language's texts into training and calibration sets, then train and calibrate the model."""
    languages = tuple(sorted(set(table["label"].to_pylist())))
    training, calibration = [], []
    label_counts = dict.fromkeys(languages, 0)
    for label, bags in zip(table["label"].to_pylist(), table["features"], strict=True):
        label_counts[label] += 1
        examples = training if label_counts[label] % CALIBRATION_STRIDE else calibration
        for bag in bags:
            buckets = bag["buckets"].values.to_numpy()
            frequencies = bag["shares"].values.to_numpy()
            examples.append(
                _Example(
                    languages.index(label), buckets, frequencies, bag["size"].as_py()
                )
            )
    model = _train(languages, training)
    return _calibrate(model, calibration) if calibration else model


def _train(languages: tuple[str, ...], examples: list[_Example]) -> LanguageModel:
    """Train with per-example stochastic gradient descent, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    for example in examples:
        embeddings[example.buckets, 0] = np.finfo(np.float32).eps
    output = rng.standard_normal((DIMENSIONS, len(languages)), np.float32)
    num_steps = min(STEPS, MAX_EPOCHS * len(examples))
    for step, example_index in enumerate(
        np.resize(rng.permutation(len(examples)), num_steps)
    ):
        example = examples[example_index]
        vectors = embeddings.take(example.buckets, axis=0)
        hidden = example.shares @ vectors
        error = _softmax(hidden @ output)
        error[example.language] -= 1
        if error[example.language] < -ERROR_TOLERANCE:
            error *= LEARNING_RATE * (1 - step / num_steps)
            embeddings[example.buckets] = vectors - np.outer(
                example.shares, output @ error
            )
            output -= np.outer(hidden, error)
    return LanguageModel(languages, embeddings, output)


def _calibrate(model: LanguageModel, examples: list[_Example]) -> LanguageModel:
    """Grid-search the logit scaling for maximum likelihood and set the out-of-distribution threshold."""
    logits = (
        np.array(
            [example.shares @ model.embeddings[example.buckets] for example in examples]
        )
        @ model.output
    )
    ngram_counts = np.array([example.size for example in examples])
    label_indices = (
        np.arange(len(examples)),
        [example.language for example in examples],
    )
    coverage = [
        example.shares @ model.is_familiar[example.buckets] for example in examples
    ]
    # Midpoint between the median subword coverage and the coverage expected from hash collisions alone.
    min_coverage = float(np.median(coverage) + model.is_familiar.mean()) / 2
    candidates = (
        replace(
            model,
            sharpness=sharpness,
            half_evidence=half_evidence,
            least_familiarity=min_coverage,
        )
        for sharpness, half_evidence in product(
            2 ** np.linspace(-2, 2, 17), (0, 10, 30, 100, 300)
        )
    )
    return max(
        candidates,
        key=lambda candidate: np.log(
            candidate.probabilities(logits, ngram_counts)[label_indices] + 1e-12
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
