"""Quality rules whose limits follow the documents of each language and source.

Every text is measured once.  The measures of each language and source go into
quantile sketches (KLL), which merge into those of each language and of all
documents.  The smaller a group, the more its limits lean on its language, and
those of a rare language on all documents.  A document goes if a measure lies far
outside the middle half of its group, and in any case if it is too short or
mostly repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import per_batch, saved, utf8, word_codes

SYMBOLS = b"#*$%&|<>"
#: Limits lie this many times the width of the middle half beyond it, and by at least the measure's slack.
REACH = 3.0
#: At this many documents, a group's own quantiles weigh as much as those of the next larger group.
EVEN_GROUP = 200
#: Texts measured at a time.
_ROWS = 512


def _measures() -> dict[str, tuple[Column, float | None, float | None]]:
    """By name: the value, and the least distance of its lower and upper limit from the middle half (None: no limit)."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": (F.col("n_symbols") / words, None, 0.2),
        "repeated_share": (F.col("n_repeat_words") / words, None, 0.25),
        "word_length": (F.col("word_chars") / words, 1.5, 2.0),
        "repeated_lines": (F.col("n_dup_lines") / words, None, 0.02),
    }


def _blended(sketches: list[str], q: float) -> Column:
    """The quantile ``q`` of nested groups, widest first, each weighing more the more documents it has."""
    widest, *narrower = sketches
    value = F.kll_sketch_get_quantile_double(widest, F.lit(q))
    for name in narrower:
        n = F.kll_sketch_get_n_double(name)
        own = F.kll_sketch_get_quantile_double(name, F.lit(q))
        value = F.coalesce((n * own + EVEN_GROUP * value) / (n + EVEN_GROUP), value)
    return value


def _measured(batch: pa.RecordBatch) -> dict[str, object]:
    raw = batch["text"].to_pylist()
    doc, codes, known = word_codes(batch["text"])
    codes, length = codes.astype(np.int64), pc.utf8_length(known).to_numpy()
    n_words = np.bincount(doc, minlength=len(raw))

    repeated = np.zeros(len(codes), bool)
    if len(codes) > 2:
        inside = np.flatnonzero(doc[2:] == doc[:-2])
        windows = np.stack([doc[inside], codes[inside], codes[inside + 1], codes[inside + 2]])
        order = np.lexsort(windows)
        same = (windows[:, order[1:]] == windows[:, order[:-1]]).all(axis=0)
        again = inside[order[np.r_[False, same] | np.r_[same, False]]] if len(order) else inside
        for i in range(3):
            repeated[again + i] = True

    lines = ([x for x in t.split(b"\n") if x.strip()] if b"\n" in t else [] for t in raw)
    return {
        **{c: batch[c] for c in ("doc_id", "lang", "source")},
        "n_words": n_words,
        "word_chars": np.bincount(doc, length[codes], len(raw)).astype(np.int64),
        "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in raw],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": np.bincount(doc[repeated], minlength=len(raw)),
    }


def apply_adaptive_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``kept`` and ``reasons`` (names of the measures out of range).

    A null text has no words and fails.  A null language or source is a group
    like any other.  Rows keep null and repeated ids as they are.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string"), F.col("source").cast("string"), utf8().alias("text")
    )
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    rows = saved(per_batch(texts, _measured, f"doc_id long, lang string, source string, {counts}", rows=_ROWS))
    measures = _measures()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumns({m: v for m, (v, _, _) in measures.items()})

    own = rows.where("not base_failed").groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m).alias(m) for m in measures])
    merged = [F.kll_merge_agg_double(m).alias(f"all_{m}") for m in measures]
    by_lang = own.groupBy(F.col("lang").alias("of_lang")).agg(*merged)
    overall = own.agg(*[F.kll_merge_agg_double(m).alias(f"any_{m}") for m in measures])
    # One row a language and source, joined to one row a language and to a single row.
    groups = rows.select("lang", "source").distinct().alias("g")
    groups = groups.join(own.alias("o"), F.expr("g.lang <=> o.lang and g.source <=> o.source"), "left").select("g.*", *measures)
    groups = groups.join(by_lang, F.expr("lang <=> of_lang"), "left").join(F.broadcast(overall), F.lit(True), "left")

    limits = []
    for name, (_, below, above) in measures.items():
        low, high = (_blended([f"any_{name}", f"all_{name}", name], q) for q in (0.25, 0.75))
        if below is not None:
            limits.append((low - F.greatest(F.lit(below), REACH * (high - low))).alias(f"least_{name}"))
        if above is not None:
            limits.append((high + F.greatest(F.lit(above), REACH * (high - low))).alias(f"most_{name}"))
    limits = groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)

    judged = rows.join(limits, F.expr("lang <=> of_lang and source <=> of_source"), "left")
    out = [
        F.when((F.col(m) < F.col(f"least_{m}") if f"least_{m}" in limits.columns else F.lit(False)) | (F.col(m) > F.col(f"most_{m}")), F.lit(m))
        for m in measures
    ]
    reasons = F.array_compact(F.array(*out))
    kept = ~F.col("base_failed") & (F.size(reasons) == 0)
    names = [c.split()[0] for c in counts.split(", ")]
    return judged.select("doc_id", *names, "base_failed", kept.alias("kept"), reasons.alias("reasons"))
