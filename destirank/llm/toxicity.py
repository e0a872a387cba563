"""Toxicity scoring with gradient-boosted trees over a few dense features, followed by isotonic calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col
from destirank.llm.documents import LabelledExamples, unused_column_name
from destirank.llm.expressions import has_word
from destirank.llm.lexicon import (
    FOLDS,
    LEETSPEAK_MAP,
    Lexicon,
    normalize_words,
    example_fold,
    extract_terms,
)
from destirank.llm.texts import WordBatch, map_texts, to_numpy
from destirank.runtime.arrays import to_lists
from destirank.runtime.bounded import create_small_table
from destirank.runtime.scratch import materialize

# Common insults in English, German, French and Spanish, as a fallback when there are too few labels to learn from.
INSULTS = """
asshole bastard bitch cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons
pathetic scum scumbag stupid worthless
abschaum arschloch depp dummkopf trottel versager vollidiot
abruti connard connasse crétin imbécile ordure salaud
cabrón estúpida estúpido gilipollas idiota imbécil pendejo
""".split()

# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
you your you're yours yourself yourselves u ur
du dich dir dein deine euch euer
tu toi ton tes vous votre
tú tus usted ustedes vosotros
""".split()

_PROXIMITY_WORDS = 4
_STRONG_WEIGHT = 0.7
_OBFUSCATION_PATTERN = rf"\pL[{''.join(LEETSPEAK_MAP)}*#]+\pL|^(\pL[.\-_]){{2,}}\pL$"

# One in every N examples is held out of tree training and used for calibration.
_CALIBRATION_EVERY = 5


def _is_near_second_person(
    words: WordBatch, is_second_person: np.ndarray
) -> np.ndarray:
    """Return a mask of the words within `_PROXIMITY_WORDS` of a second-person pronoun in the same text."""
    positions = np.arange(len(words.codes)) + words.owners * _PROXIMITY_WORDS
    pronoun_pos = np.append(positions[is_second_person], np.iinfo(np.int64).max)
    return (
        pronoun_pos[np.searchsorted(pronoun_pos, positions - _PROXIMITY_WORDS)]
        <= positions + _PROXIMITY_WORDS
    )


def dense_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute the features of each text, keyed by feature name. Densities and rates are normalized by word count."""
    words = WordBatch.of(texts)
    n_words = np.maximum(words.total(), 1)
    tokens = normalize_words(words.vocabulary)
    terms, stems = extract_terms(tokens)
    word_weight = lexicon.weigh(words, terms, folds)
    stem_weight = lexicon.weigh(words, stems, folds)
    is_insult = words.each(pc.is_in(terms, pa.array(INSULTS)))
    weight = np.maximum.reduce([word_weight, stem_weight, is_insult])
    is_second_person = words.each(pc.is_in(tokens, pa.array(SECOND_PERSON)))
    is_obfuscated = words.each(pc.match_substring_regex(tokens, _OBFUSCATION_PATTERN))
    word_features = {
        "lexicon_density": weight,
        "strong_term_density": weight >= _STRONG_WEIGHT,
        "word_density": word_weight,
        "stem_density": stem_weight,
        "insult_density": is_insult,
        "second_person_rate": is_second_person,
        "addressed_density": weight * _is_near_second_person(words, is_second_person),
        "capitals_rate": words.each(pc.utf8_is_upper(words.vocabulary))
        & (words.each(pc.utf8_length(tokens)) > 1),
        "punctuation_rate": words.each(
            pc.subtract(pc.utf8_length(words.vocabulary), pc.utf8_length(tokens))
        ),
        "exclamation_rate": words.each(pc.count_substring(words.vocabulary, "!")),
        "obfuscation_rate": is_obfuscated,
        "obfuscated_term_density": weight * is_obfuscated,
    }
    rates = {
        name: words.total(values) / n_words for name, values in word_features.items()
    }
    return rates | {
        "strongest_term": words.largest(weight),
        "lexicon_total": words.total(weight),
    }


def _feature_vector(lexicon: Lexicon, text: Column | str, fold: Column) -> Column:
    def featurize(texts: pa.Array, folds: pa.Array) -> pa.Array:
        return to_lists(
            np.column_stack(
                list(dense_features(texts, to_numpy(folds), lexicon).values())
            )
        )

    return array_to_vector(map_texts(featurize, "array<double>", text, fold))


def _with_tree_score(
    trees: GBTClassificationModel, df: DataFrame, features_col: str, output_col: str
) -> DataFrame:
    param_map = {trees.featuresCol: features_col, trees.probabilityCol: output_col}
    scored_df = trees.transform(
        df, param_map | {trees.rawPredictionCol: "", trees.predictionCol: ""}
    )
    return scored_df.withColumn(output_col, vector_to_array(output_col)[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. `trees` and `calibration` are None unless the training split had both labels."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        examples: LabelledExamples,
        rounds: int = 15,
        max_depth: int = 3,
        max_examples: int = 20_000,
        max_terms: int = 20_000,
    ) -> Self:
        """Fit a lexicon of up to `max_terms` on all examples, and the trees and calibrator on up to `max_examples`."""
        lexicon = Lexicon.fit(examples, max_terms)
        features_df = examples.texts(max_examples).select(
            "hash",
            F.col("label").cast("double"),
            (F.pmod("hash", _CALIBRATION_EVERY) == 0).alias("calibrates"),
            _feature_vector(lexicon, "text", example_fold()).alias("features"),
        )
        # The sample is bounded, and a single sorted partition makes training deterministic on any cluster.
        sample_df = materialize(features_df.orderBy("hash").limit(max_examples))
        train_df = sample_df.filter("NOT calibrates")
        if len(train_df.select(F.collect_set("label")).first()[0]) < 2:
            return cls(lexicon)
        booster = GBTClassifier(
            maxIter=rounds,
            maxDepth=max_depth,
            stepSize=0.2,
            maxBins=256,
            minInstancesPerNode=2,
            seed=0,
        )
        trees = booster.fit(train_df)

        holdout_df = _with_tree_score(
            trees, sample_df.filter("calibrates"), "features", "raw"
        ).select("raw", "label")
        # Anchor both endpoints so the curve still increases when calibration examples are few or all alike.
        anchors_df = create_small_table(
            sample_df.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "raw double, label double"
        )
        return cls(
            lexicon,
            trees,
            IsotonicRegression(featuresCol="raw").fit(
                holdout_df.union(anchors_df).coalesce(1)
            ),
        )

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add `output_col` with the probability that each text, taken as a whole, is toxic.

        Null texts and texts without words score 0, as does every text if no trees were fitted. Rows are scored
        independently, and an existing `output_col` is overwritten.
        """
        if self.trees is None:
            return docs.withColumn(output_col, F.lit(0.0))
        features_col, raw_col, calibrated_col = (
            unused_column_name(docs, name)
            for name in ("_features", "_raw", "_calibrated")
        )
        features_df = docs.withColumn(
            features_col,
            _feature_vector(self.lexicon, quoted_col(text_col), F.lit(FOLDS)),
        )
        param_map = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored_df = self.calibration.transform(
            _with_tree_score(self.trees, features_df, features_col, raw_col), param_map
        )
        probability = F.when(
            has_word(quoted_col(text_col)), F.col(calibrated_col)
        ).otherwise(0.0)
        return scored_df.withColumn(output_col, probability).drop(
            features_col, raw_col, calibrated_col
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        score_col = unused_column_name(docs, "score")
        return (
            self.score(docs, text_col, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )
