"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over character n-grams. An SVM that only
has to separate two related languages can concentrate its weights on the few spellings in which they differ.
"""

import re
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from chainsieve.llm.arrays import lengths_to_offsets, pack, unpack
from chainsieve.llm.fitting import class_sizes, sample_per_class
from chainsieve.llm.frames import (
    apply_in_slices,
    quoted_col,
    utf8_text_col,
    with_struct_fields,
)
from chainsieve.llm.ngrams import profiles
from chainsieve.session import create_small_df

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
HASH_BITS = 14
MAX_EPOCHS = 1_000

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class labels and one SVM weight vector per class pair, in ``combinations`` order."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class and its confidence for each feature vector.

        The class with the most votes is predicted, with ties broken by mean margin. The confidence is that class's
        lowest pairwise probability.
        """
        n_classes, (first, second) = len(self.classes), np.triu_indices(
            len(self.classes), 1
        )
        margins = np.ones((len(features), n_classes, n_classes))
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        predictions = (
            (margins > 0).sum(axis=2) + np.tanh(margins.mean(axis=2)) / 2
        ).argmax(axis=1)
        # Under the squared hinge loss, a margin m estimates a probability of (1 + m) / 2.
        min_margins = margins[np.arange(len(features)), predictions].min(axis=1)
        return np.array(self.classes, object)[predictions], (
            (1 + min_margins) / 2
        ).clip(0, 1)


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``family_pred`` and a confidence ``score`` from 0 to 1, computed over each full text.

        Existing columns with these names are replaced. A text that is null or has no letters gets ``und`` and score 0,
        as does every text if the training set was empty. Exact ties go to the first label in sort order. Duplicate
        rows get the same prediction, and empty input gives empty output.
        """
        schema = "struct<lang_pred: string, family_pred: string, score: double>"
        return with_struct_fields(
            docs,
            apply_in_slices(
                docs.sparkSession, self._identify, schema, utf8_text_col(text_column)
            ),
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        languages, families = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = profiles(texts, NGRAM_ORDERS, HASH_BITS)
            families, scores = self.families.decide(features)
            has_no_letters = [
                _LETTER.search(text) is None for text in texts.to_pylist()
            ]
            families[has_no_letters], scores[has_no_letters] = UNDETERMINED, 0
            for family, classifier in self.languages.items():
                in_family = (families == family) & ~np.array(has_no_letters)
                languages[in_family], confidence = classifier.decide(
                    features[in_family]
                )
                scores[in_family] *= confidence
        return pa.StructArray.from_arrays(
            [languages, families, scores], ["lang_pred", "family_pred", "score"]
        )


def train_language_id(
    labelled_df: DataFrame,
    lang_column: str = "lang",
    text_column: str = "text",
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows_per_language: int = 2_000,
    cost: float = 10.0,
) -> LanguageModel:
    """Train on at most ``max_rows_per_language`` distinct texts per language, fitting each SVM in its own task.

    Rows with a null language or no letters are ignored. ``cost`` is the SVM's C parameter, which trades off margin
    violations against large weights.
    """
    spark = labelled_df.sparkSession
    examples_df = labelled_df.select(
        quoted_col(lang_column).cast("string").alias("label"),
        utf8_text_col(text_column).alias("text"),
    )
    examples_df = examples_df.filter(
        col("label").isNotNull() & col("text").rlike(_LETTER.pattern)
    )
    sizes = class_sizes(examples_df)
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes_by_family: dict[str, list[str]] = {}
    for code in sizes:
        family = family_by_code.get(code) or family_by_code.get(
            re.split("[-_]", code.lower())[0], code
        )
        codes_by_family.setdefault(family, []).append(code)
    codes_by_family = dict(sorted(codes_by_family.items()))

    # Each class pair holds the positive and negative languages of one SVM. Family-level pairs come first.
    class_pairs = list(combinations(codes_by_family.values(), 2))
    end_offsets = [len(class_pairs)]
    for codes in codes_by_family.values():
        class_pairs += combinations([[code] for code in codes], 2)
        end_offsets.append(len(class_pairs))
    weights = np.zeros((len(class_pairs), 1 << HASH_BITS), np.float32)
    if class_pairs:
        assignments = [
            (code, pair_id, sign)
            for pair_id, class_pair in enumerate(class_pairs)
            for sign, codes in zip((1, -1), class_pair, strict=True)
            for code in codes
        ]
        sparse_features = apply_in_slices(
            spark,
            _sparse_profiles,
            "struct<columns: binary, values: binary>",
            col("text"),
        )
        sample_df = with_struct_fields(
            sample_per_class(examples_df, max_rows_per_language), sparse_features
        ).drop("text")
        # The number of languages is bounded, so the assignments are small enough to broadcast.
        training_df = sample_df.join(
            broadcast(
                create_small_df(spark, assignments, "label string, duel int, sign int")
            ),
            "label",
        )
        svms_df = training_df.groupBy("duel").applyInArrow(
            lambda rows: _fit_svm(rows, cost), "duel int, weights binary"
        )
        for pair_id, weight_bytes in svms_df.collect():
            weights[pair_id] = np.frombuffer(weight_bytes, np.float32)

    family_weights, *language_weights = np.split(weights, end_offsets[:-1])
    classifiers = {
        family: OneVsOneClassifier(codes, w)
        for (family, codes), w in zip(
            codes_by_family.items(), language_weights, strict=True
        )
    }
    return LanguageModel(
        OneVsOneClassifier(list(codes_by_family), family_weights), classifiers
    )


def _sparse_profiles(texts: pa.Array) -> pa.Array:
    rows = profiles(texts, NGRAM_ORDERS, HASH_BITS)
    offsets = lengths_to_offsets(np.count_nonzero(rows, axis=1))
    columns = rows.nonzero()[1].astype(np.uint16)
    return pa.StructArray.from_arrays(
        [pack(columns, offsets), pack(rows[rows > 0], offsets)], ["columns", "values"]
    )


def _fit_svm(examples: pa.Table, cost: float, tolerance: float = 0.02) -> pa.Table:
    """Fit a class-balanced binary SVM by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("sign", "columns", "values")]
    )
    columns, offsets = unpack(examples["columns"], np.uint16)
    values = unpack(examples["values"], np.float32)[0]
    signs = examples["sign"].to_pylist()
    rows = list(
        zip(
            np.split(columns, offsets[1:-1]),
            np.split(values, offsets[1:-1]),
            signs,
            strict=True,
        )
    )
    diagonal = {sign: signs.count(sign) / (cost * len(signs)) for sign in (1, -1)}

    weights = np.zeros(1 << HASH_BITS, np.float32)
    multipliers = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(rows)).tolist():
            columns, values, sign = rows[i]
            gradient = (
                sign * float(weights.take(columns) @ values)
                - 1
                + diagonal[sign] * multipliers[i]
            )
            if delta := max(-multipliers[i], -gradient / (1 + diagonal[sign])):
                multipliers[i] += delta
                weights[columns] += delta * sign * values
                max_delta = max(max_delta, abs(delta))
        if max_delta < tolerance:
            break
    else:
        warnings.warn(
            f"A machine had not converged after {MAX_EPOCHS} epochs",
            RuntimeWarning,
            stacklevel=1,
        )
    return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})
