"""Language identification using prediction by partial matching (PPM, escape method C with exclusions).

Each language has a static byte-level context tree, built from counts over all training texts. A text is assigned
to the language whose tree encodes it in the fewest bits.

A node is a byte n-gram packed into one integer: a sentinel 1 followed by the bytes, oldest first. The root is
therefore 1, and a node's context is the node shifted right by one byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from destirank.functions.columns import quoted_col
from destirank.llm.documents import with_struct_fields
from destirank.llm.texts import (
    concat_text_bytes,
    flat_map_texts,
    map_texts,
    to_numpy,
    to_struct,
)
from destirank.runtime.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 6
_ROOT = 1


def _node_suffixes(nodes: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel = 1 << 8 * length
    return nodes & (sentinel - 1) | sentinel


def _node_lengths(nodes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << 8 * np.arange(MAX_ORDER + 2), nodes, "right") - 1


def _extract_ngram_nodes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one node per byte, with up to `order` preceding bytes of the same text, and the text offsets."""
    data, offsets = concat_text_bytes(texts)
    nodes = np.full(len(data), _ROOT, np.int64)
    for lag in range(order, -1, -1):
        nodes <<= 8
        nodes[lag:] |= data[: max(len(data) - lag, 0)]
    for position in range(order):
        truncated_indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        nodes[truncated_indices] = _node_suffixes(
            nodes[truncated_indices], position + 1
        )
    return nodes, offsets


class ContextTree(NamedTuple):
    """PPM context tree: sorted nodes, with the bit costs of each node's last byte in context and of its escape.

    Counts are static, so the symbols an escape excludes from the next shorter context are known in advance and
    accounted for in `escape_bits`. The root's escape cost also covers a uniform distribution over unseen bytes.
    """

    nodes: np.ndarray
    symbol_bits: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, counts: np.ndarray) -> Self:
        sort_indices = np.argsort(nodes)
        children = nodes[sort_indices]
        counts = counts[sort_indices]
        nodes = np.r_[_ROOT, children]
        context_idx = np.searchsorted(nodes, children >> 8)
        suffix_idx = np.searchsorted(
            nodes, _node_suffixes(nodes, np.maximum(_node_lengths(nodes) - 1, 0))
        )

        n_symbols = np.bincount(context_idx, minlength=len(nodes))
        totals = np.maximum(np.bincount(context_idx, counts, len(nodes)) + n_symbols, 1)
        excluded = np.bincount(
            context_idx, np.r_[0, counts][suffix_idx[1:]], len(nodes)
        )
        escape = np.where(
            n_symbols > 0,
            n_symbols / totals * totals[suffix_idx] / (totals[suffix_idx] - excluded),
            1.0,
        )
        escape[0] /= max(256 - n_symbols[0], 1)
        return cls(
            nodes, np.r_[0, -np.log2(counts / totals[context_idx])], -np.log2(escape)
        )

    def _look_up(
        self, query_nodes: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self.nodes, query_nodes, "right") - 1
        found = self.nodes[indices] == query_nodes
        return found, np.where(found, values[indices], 0.0)

    def code_lengths(self, nodes: np.ndarray) -> np.ndarray:
        """Return the bit cost of each node's last byte, including escapes to the longest context that contains it."""
        bits = np.zeros(len(nodes))
        pending = np.arange(len(nodes))
        lengths = _node_lengths(nodes)
        while len(pending):
            found, symbol_bits = self._look_up(nodes, self.symbol_bits)
            bits[pending] += symbol_bits
            bits[pending[~found]] += self._look_up(
                nodes[~found] >> 8, self.escape_bits
            )[1]
            needs_backoff = ~found & (lengths > 1)
            pending = pending[needs_backoff]
            lengths = lengths[needs_backoff] - 1
            nodes = _node_suffixes(nodes[needs_backoff], lengths)
        return bits


def _count_nodes(docs: DataFrame, order: int, text: str, language: str) -> DataFrame:
    """Return (lang, node, count). Tasks count the longest n-grams, which are summed to get lower-order counts."""

    def count_batch(texts: pa.Array, languages: pa.Array) -> Iterator[pa.RecordBatch]:
        for lang in languages.unique():
            nodes, counts = np.unique(
                _extract_ngram_nodes(texts.filter(pc.equal(languages, lang)), order)[0],
                return_counts=True,
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(nodes)), "node": nodes, "count": counts}
            )

    lang_col = quoted_col(language).cast("string")
    labelled_docs = docs.filter(lang_col.isNotNull())
    partial_counts = flat_map_texts(
        labelled_docs,
        count_batch,
        "lang string, node bigint, count bigint",
        quoted_col(text),
        lang_col,
    )
    longest_ngrams = partial_counts.groupBy("lang", "node").agg(
        F.sum("count").alias("count")
    )
    sentinels = F.filter(
        F.lit([1 << 8 * length for length in range(1, order + 2)]),
        lambda sentinel: sentinel <= F.col("node"),
    )
    suffixes = F.explode(
        F.transform(sentinels, lambda sentinel: F.col("node") % sentinel + sentinel)
    )
    return (
        longest_ngrams.withColumn("node", suffixes)
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
    )


def _prune_nodes(counts: DataFrame, max_nodes: int) -> DataFrame:
    """Keep each language's most frequent nodes, splitting the `max_nodes` budget equally between languages.

    Pruning uses a count threshold. No node is more frequent than its context or suffix, so the result is a tree.
    Counts are binned into eight buckets per doubling, so a language's histogram has a few hundred rows at most.
    """
    buckets = counts.groupBy("lang", F.floor(8 * F.log2("count")).alias("step"))
    histogram = materialize(
        buckets.agg(F.min("count").alias("count"), F.count("*").alias("nodes"))
    )
    nodes_per_lang = max_nodes // max(histogram.select("lang").distinct().count(), 1)
    cumulative = histogram.withColumn(
        "nodes",
        F.sum("nodes").over(Window.partitionBy("lang").orderBy(F.desc("count"))),
    )
    thresholds = (
        cumulative.filter(F.col("nodes") <= nodes_per_lang)
        .groupBy("lang")
        .agg(F.min("count").alias("least"))
    )
    # Safe to broadcast: `thresholds` only lists languages that keep a node, so it has at most `max_nodes` rows.
    return (
        counts.join(F.broadcast(thresholds), "lang")
        .filter("count >= least")
        .drop("least")
    )


@dataclass(frozen=True)
class LanguageModel:
    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        max_nodes: int = 1_000_000,
        text: str = "text",
        language: str = "lang",
    ) -> Self:
        """Count contexts of up to `order` bytes in all texts with a non-null language, including duplicate rows.

        The model has at most `max_nodes` nodes of 24 bytes each. Above that limit, the rarest contexts are pruned
        and the model backs off to shorter ones.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")
        pruned_counts = _prune_nodes(
            materialize(_count_nodes(docs, order, text, language)), max_nodes
        ).toArrow()
        trees = {}
        for lang in sorted(pruned_counts["lang"].unique().to_pylist()):
            lang_counts = pruned_counts.filter(pc.field("lang") == lang)
            trees[lang] = ContextTree.of(
                lang_counts["node"].to_numpy(), lang_counts["count"].to_numpy()
            )
        return cls(trees, order)

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `lang_pred`, its posterior `score` under a uniform prior, and the text's `code_bits` in that language.

        Texts are never truncated, and ties go to the first language in code point order. Null texts and texts
        without letters get `und` with a score and code length of 0, as do all texts if the model is empty.
        Rows are scored independently. Existing columns with the output names are replaced.
        """
        languages = [*self.trees, UNDETERMINED]
        order = self.order
        broadcast_trees = docs.sparkSession.sparkContext.broadcast(
            [tuple(tree) for tree in self.trees.values()]
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            best_idx = np.full(len(texts), len(languages) - 1)
            score = np.zeros(len(texts))
            min_bits = np.zeros(len(texts))
            has_letter = to_numpy(pc.match_substring_regex(texts, r"\pL"))
            if broadcast_trees.value and has_letter.any():
                nodes, offsets = _extract_ngram_nodes(texts.filter(has_letter), order)
                encoded = pa.array(nodes).dictionary_encode()
                unique_nodes = to_numpy(encoded.dictionary)
                indices = to_numpy(encoded.indices).astype(np.intp)
                costs = (
                    ContextTree(*tree).code_lengths(unique_nodes)
                    for tree in broadcast_trees.value
                )
                bits = np.array(
                    [np.add.reduceat(cost[indices], offsets[:-1]) for cost in costs]
                )
                best_idx[has_letter], min_bits[has_letter] = bits.argmin(
                    axis=0
                ), bits.min(axis=0)
                score[has_letter] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            return to_struct(
                lang_pred=pa.array(languages).take(best_idx),
                score=score,
                code_bits=min_bits,
            )

        return with_struct_fields(
            docs,
            map_texts(
                predict_batch,
                "lang_pred string, score double, code_bits double",
                quoted_col(text),
            ),
        )
