"""Language identification that selects the character model with the lowest cross-entropy and rejects poor fits."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    median,
    percentile,
    when,
)

from cohortmill.functions import draws
from cohortmill.functions.text import quoted
from cohortmill.llm.batches import apply_in_batches, broadcast_model, slice_bounds
from cohortmill.llm.frames import read_text_column, with_struct_fields, with_temp_column
from cohortmill.llm.kneser_ney import CharacterModel, estimate, ngrams, symbol_table
from cohortmill.runtime import create_local_df, materialize_as_parquet

UNDETERMINED = "und"
# Text length, in symbols, at which sampling noise adds as much variance to cross-entropy as topic and style do.
NOISE_SYMBOLS = 200
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols bigint, rejected boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, their `typical` held-out cross-entropy, and the rejection `tolerance` above it."""

    symbols: np.ndarray
    models: dict[str, CharacterModel]
    typical: dict[str, float] = field(default_factory=dict)
    tolerance: float = np.inf

    def identify(self, texts: pa.Array) -> pa.Array:
        bits, n_symbols = self._bits(texts)
        is_scored = (n_symbols > 0) & bool(self.models)
        labels = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        entropy = np.zeros(len(texts))
        rejected = n_symbols == 0
        if is_scored.any():
            entropies = bits[:, is_scored] / n_symbols[is_scored]
            best_indices, entropy[is_scored] = entropies.argmin(0), entropies.min(0)
            labels[is_scored] = np.array(list(self.models), object)[best_indices]
            score[is_scored] = 1 / np.exp2(
                (entropy[is_scored] - entropies) * np.sqrt(n_symbols[is_scored])
            ).sum(0)
            baselines = np.array(
                [self.typical.get(label, np.inf) for label in self.models]
            )[best_indices]
            rejected[is_scored] = (
                excess(entropy[is_scored], baselines, n_symbols[is_scored])
                > self.tolerance
            )
        return pa.StructArray.from_arrays(
            [
                pa.array(labels, pa.string()),
                score,
                pa.array(entropy, mask=~is_scored),
                n_symbols,
                rejected,
            ],
            ["lang_pred", "score", "cross_entropy", "n_symbols", "rejected"],
        )

    def _bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log2-likelihood per language and text, and the symbol count per text.

        Each distinct n-gram in a chunk is looked up once per model.
        """
        bits = np.zeros((len(self.models), len(texts)))
        n_symbols = np.zeros(len(texts), np.int64)
        for grams, offsets in ngrams(texts, self.symbols):
            encoded = pa.array(grams).dictionary_encode()
            has_symbols = np.diff(offsets) > 0
            unique_grams = encoded.dictionary.to_numpy()
            gram_indices = encoded.indices.to_numpy().astype(np.intp)
            n_symbols += np.diff(offsets)
            for model_bits, model in zip(bits, self.models.values()):
                gram_bits = -np.log2(model.probabilities(unique_grams))
                model_bits[has_symbols] += np.add.reduceat(
                    gram_bits[gram_indices], offsets[:-1][has_symbols]
                )
        return bits, n_symbols


def excess(cross_entropy, baseline, n_symbols):
    """Return the bits per symbol above `baseline`, scaled down for noise in short texts. Accepts arrays or columns."""
    return (cross_entropy - baseline) / (1 + NOISE_SYMBOLS / n_symbols) ** 0.5


def train(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_ngrams: int = 2_000_000,
    calibration_share: float = 0.1,
    rejection_rate: float = 0.001,
    min_tolerance: float = 1.0,
) -> LanguageIdentifier:
    """Train a model per language on all labelled rows that contain a letter, without deduplicating them.

    The models hold up to `max_ngrams` in total, and only the models are collected to the driver. Rejection is
    calibrated on a held-out `calibration_share` of the texts, sampled by content so that duplicates land in the same
    split. The calibration models are trained without the holdout and then discarded. They get a separate `max_ngrams`
    budget, so that their scores are comparable to those of the final models.
    The tolerance is set to reject `rejection_rate` of the holdout, with a floor of `min_tolerance` bits per symbol.
    A language with no held-out text is never rejected.
    """
    spark, symbols = docs.sparkSession, symbol_table()
    labelled_df = docs.select(
        col(quoted(lang)).cast("string").alias("lang"),
        _text_if_has_letters(text).alias("text"),
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL").withColumn(
        "set_aside", draws.uniform(0, "calibration", "text") < calibration_share
    )
    # The final models train on every text; the calibration models exclude the holdout.
    is_final = explode(
        when(col("set_aside"), lit([True])).otherwise(lit([True, False]))
    )
    grouped_counts = (
        _count_ngrams(labelled_df, symbols)
        .withColumn("final", is_final)
        .groupBy("final", "lang", "gram")
    )
    models = estimate(
        grouped_counts.agg(F.sum("n").alias("n")), ["final", "lang"], max_ngrams
    )
    final_models, calibration_models = (
        {label: model for (final, label), model in models.items() if final == flag}
        for flag in (True, False)
    )

    holdout_df = labelled_df.filter("set_aside")
    scored_df = holdout_df.select(
        "lang",
        _predict_language(
            spark, LanguageIdentifier(symbols, calibration_models), "text"
        ).alias("found"),
    )
    scored_df = materialize_as_parquet(
        scored_df.select("lang", "found.*").distinct(), "calibration"
    )
    scored_df = scored_df.filter("lang = lang_pred AND cross_entropy IS NOT NULL")
    # Rounding bounds the number of distinct values that an exact percentile has to keep.
    baselines = (
        scored_df.groupBy("lang").agg(median(F.round("cross_entropy", 2))).collect()
    )
    excess_bits = F.round(
        excess(col("cross_entropy"), col("typical"), col("n_symbols")), 2
    )
    joined_df = scored_df.join(
        broadcast(create_local_df(spark, baselines, "lang string, typical double")),
        "lang",
    )
    tolerance = joined_df.agg(
        greatest(percentile(excess_bits, 1 - rejection_rate), lit(min_tolerance))
    ).first()[0]
    return LanguageIdentifier(symbols, final_models, dict(baselines), tolerance)


def predict(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Score each row independently on its full text and add these columns, replacing any of the same name:

    lang_pred      the language with the lowest cross-entropy, with ties broken by name
    score          its confidence, normalized across languages, from 0 to 1
    cross_entropy  its bits per symbol, averaged over `n_symbols`
    rejected       whether the cross-entropy is too far above the baseline for that language

    A text that is null or has no letters is labelled `und` with score 0 and rejected. An identifier with no models
    labels every text `und` but rejects no others. Duplicate rows get the same result, and empty input returns no rows.
    """
    return with_struct_fields(
        docs, _predict_language(docs.sparkSession, identifier, text)
    )


def filter_identified(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Return the rows that `predict` does not reject, unchanged."""
    scored_df, prediction = with_temp_column(
        docs, _predict_language(docs.sparkSession, identifier, text)
    )
    return scored_df.filter(~prediction["rejected"]).drop(prediction)


def _text_if_has_letters(text: str) -> Column:
    return when(col(quoted(text)).rlike(r"\p{L}"), read_text_column(text)).otherwise("")


def _predict_language(
    spark: SparkSession, identifier: LanguageIdentifier, text: str
) -> Column:
    identifier_bc = broadcast_model(spark, identifier)
    return apply_in_batches(
        lambda texts: identifier_bc.value.identify(texts),
        _text_if_has_letters(text),
        _PREDICTION_SCHEMA,
    )


def _count_ngrams(labelled_df: DataFrame, symbols: np.ndarray) -> DataFrame:
    """Return partial n-gram counts for each slice of texts, grouped by `lang` and `set_aside`."""
    symbols_bc = broadcast_model(labelled_df.sparkSession, symbols)

    def count_partition(batches):
        for batch in batches:
            for label, is_holdout in set(
                zip(batch["lang"].to_pylist(), batch["set_aside"].to_pylist())
            ):
                in_group = pc.and_(
                    pc.equal(batch["lang"], label),
                    pc.equal(batch["set_aside"], is_holdout),
                )
                texts = batch["text"].filter(in_group)
                for chunk, _ in chain.from_iterable(
                    ngrams(texts[a:b], symbols_bc.value) for a, b in slice_bounds(texts)
                ):
                    grams, n = pc.value_counts(chunk).flatten()
                    group_cols = {
                        "lang": pa.repeat(label, len(n)),
                        "set_aside": pa.repeat(is_holdout, len(n)),
                    }
                    yield pa.record_batch({**group_cols, "gram": grams, "n": n})

    return labelled_df.mapInArrow(
        count_partition, "lang string, set_aside boolean, gram bigint, n bigint"
    )
