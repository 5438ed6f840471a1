"""Find and redact personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns with checks (digit counts, number ranges, the card check digit)
give the sure spans.  Beside them two generous patterns propose candidates of
any shape that may be personal data; their spans may overlap each other and the
sure ones.  Gradient-boosted trees score each candidate by its format and the
words before it.  They learn from all texts which candidate shapes the strict
patterns confirm, and a threshold per kind, calibrated on held-out texts,
selects those precise enough to redact as well.  Candidates of one format count
as one weighted row, so the fit stays small however many texts there are.

Everything runs as built-in column expressions.  The fitted trees are turned
into one such expression too, so scoring needs neither a join nor Python.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.llm.tables import free_name, stored

KINDS = ["email", "ip", "card", "phone"]
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# The possessive repeats (++) change no match; they keep long runs from overflowing the matcher's stack or being read again
# from each of their characters. An address may start where the last one ended, or where no character of its name precedes.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Generous candidates: anything around an @, and long runs of digits with any separators.
WIDE = {
    "email": r"[^\s@<>()\[\],;]{1,64}@[^\s@<>()\[\],;]{3,255}",
    "phone": r"[0-9+(][0-9 ().+/-]{6,26}[0-9]",
}
# Of the candidates a threshold selects on held-out documents, so many must be confirmed.
PRECISION = 0.98
_CUE = r"(?i)(phone|tel|call|mobile?|fax|card|visa|mail|contact|kontakt|correo|courriel)\W*$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit of ``digits`` is right as a card's check digit."""
    def value(k: Column) -> Column:
        x = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, 2 * x - F.when(x > 4, 9).otherwise(0)).otherwise(x)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, k: a + value(k))
    return total % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    count = F.length(_digits(hit))
    if kind == "card":
        return F.when(count.between(12, 19), _passes_luhn(_digits(hit))).otherwise(False)
    return count.between(9, 15)


def _checked(kind: str):
    return lambda match: _valid(kind, match["hit"])


def _sums_before(lengths: Column) -> Column:
    """For each of ``lengths`` the sum of those before it; in blocks, as an array can only grow by being copied."""
    def run(values: Column, start: Column) -> Column:
        zero = F.struct(start.cast("long").alias("at"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(values, zero, lambda a, x: F.struct(
            (a["at"] + x).alias("at"), F.concat(a["out"], F.array(a["at"])).alias("out")), lambda a: a["out"])

    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(256)), lambda k: F.slice(lengths, k, 256))
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, x: a + x))
    return F.flatten(F.zip_with(blocks, run(totals, F.lit(0)), run))


def _with_matches(docs: DataFrame, text: str, patterns: dict[str, str], prefix: str) -> DataFrame:
    """``docs`` with, per kind, the array ``<prefix><kind>`` of matches: ``hit``, ``start``, ``end`` and what stands ``before``."""
    some = {k: F.when(F.col(text).rlike("@" if k == "email" else "[0-9]"), F.col(text)).otherwise("") for k in patterns}
    docs = docs.withColumns({f"{prefix}{k}_hits": F.regexp_extract_all(some[k], F.lit(p), F.lit(0)) for k, p in patterns.items()})
    # The text between the matches gives their places.
    docs = docs.withColumns({f"{prefix}{k}_gaps": F.when(F.size(f"{prefix}{k}_hits") > 0, F.slice(
        F.split(some[k], p, -1), 1, F.size(f"{prefix}{k}_hits"))).otherwise(F.array().cast("array<string>")) for k, p in patterns.items()})
    found = {}
    for k in patterns:
        hits, gaps = F.col(f"{prefix}{k}_hits"), F.col(f"{prefix}{k}_gaps")
        pairs = F.zip_with(gaps, hits, lambda g, h: F.struct(
            h.alias("hit"), F.length(g).alias("gap"), F.length(h).alias("size"), F.right(g, F.lit(24)).alias("before")))
        places = _sums_before(F.zip_with(gaps, hits, lambda g, h: (F.length(g) + F.length(h)).cast("long")))
        found[f"{prefix}{k}"] = F.when(F.size(hits) > 0, F.zip_with(pairs, places, lambda p, at: F.struct(
            p["hit"].alias("hit"), (at + p["gap"]).alias("start"), (at + p["gap"] + p["size"]).alias("end"), p["before"].alias("before"))))
    empty = F.array().cast("array<struct<hit:string,start:bigint,end:bigint,before:string>>")
    docs = docs.withColumns({name: F.coalesce(c, empty) for name, c in found.items()})
    return docs.drop(*[f"{prefix}{k}_{x}" for k in patterns for x in ("hits", "gaps")])


def _spans(kind: str, matches: Column) -> Column:
    """Matches as ``(start, kind_no, end)``, which sorts by start and then by kind."""
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def _place(span: Column) -> Column:
    """Start and length in one number: sets of numbers are compared by hashing, sets of structs pair by pair."""
    return F.shiftleft(span["start"], 31) + span["end"] - span["start"]


def _features(m: Column) -> dict[str, Column]:
    """Format and context of a candidate; none says whether a strict check passes."""
    hit = m["hit"]
    count = lambda chars: F.length(hit) - F.length(F.translate(hit, chars, ""))
    return {
        "length": F.length(hit), "digits": count("0123456789"), "plus": F.substring(hit, 1, 1) == "+", "pluses": count("+"),
        "dots": count("."), "dashes": count("-"), "blanks": count(" "), "brackets": count("()"), "slashes": count("/"),
        "last_dot": F.length(hit) - F.instr(F.reverse(hit), ".") - F.instr(hit, "@"),
        "cue": m["before"].rlike(_CUE), "glued": m["before"].rlike(r"[\w.+-]$"),
        "odd": F.length(F.regexp_replace(hit, r"[A-Za-z0-9._%+@() -]", "")),
    }


def _as_column(model: GBTClassificationModel, features: list[Column]) -> Column:
    """The probability that ``model`` gives, as a plain expression over its features."""
    def walk(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        test = features[node.split().featureIndex()] <= float(node.split().threshold())
        return F.when(test, walk(node.leftChild())).otherwise(walk(node.rightChild()))

    margin = reduce(lambda a, b: a + b, [walk(t._java_obj.rootNode()) * w for t, w in zip(model.trees, model.treeWeights)])
    return 1 / (1 + F.exp(-2 * margin))


class Selector:
    """Fitted trees and thresholds; selects candidates of each kind in :data:`WIDE`."""

    def __init__(self, models: dict[str, tuple[GBTClassificationModel, float]]):
        self.models = models

    def chosen(self, kind: str, matches: Column) -> Column:
        """Those of ``matches`` whose score reaches the threshold of ``kind``."""
        if kind not in self.models:
            return F.slice(matches, 1, 0)
        model, threshold = self.models[kind]
        return F.filter(matches, lambda m: _as_column(model, [c.cast("double") for c in _features(m).values()]) >= threshold)


def _candidates(docs: DataFrame, text_col: str) -> DataFrame:
    """How often each format of a candidate occurs in the distinct texts of ``docs``: ``kind, held_out, label``, the features and ``n``."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).where(F.col("text").rlike("[@0-9]"))
    found = _with_matches(_with_matches(texts.withColumn("at", F.xxhash64("text")), "text", PATTERNS, "sure_"), "text", WIDE, "wide_")
    names = list(_features(F.struct(F.lit("").alias("hit"), F.lit("").alias("before"))))

    def row(place: Column, label: float, kind: Column, features: list[Column]) -> Column:
        return F.struct(place.alias("place"), F.lit(label).alias("label"), kind.cast("int").alias("kind"),
                        *[c.cast("double").alias(n) for n, c in zip(names, features)])

    sure = [F.transform(F.filter(f"sure_{k}", _checked(k)), lambda m: row(_place(m), 1.0, F.lit(None), [F.lit(None)] * len(names))) for k in KINDS]
    wide = [F.transform(f"wide_{k}", lambda m: row(_place(m), 0.0, F.lit(KINDS.index(k)), list(_features(m).values()))) for k in WIDE]
    # A place has at most one generous candidate: only those of e-mail addresses hold an @.
    places = found.select("at", F.inline(F.concat(*sure, *wide))).groupBy("at", "place").agg(*[F.max(c).alias(c) for c in ("label", "kind", *names)])
    held_out = (F.pmod("at", F.lit(3)) == 0).alias("held_out")
    return places.where("kind is not null").groupBy("kind", held_out, "label", *names).agg(F.count("*").cast("double").alias("n"))


def fit(docs: DataFrame, text_col: str = "text") -> Selector:
    """Fit on two thirds of all distinct texts and calibrate on the others.

    A kind without both confirmed and rejected candidates there, or without a
    threshold that is precise enough, selects nothing beyond the sure spans.
    """
    rows = stored(_candidates(docs, text_col), "pii_candidates")
    names = [c for c in rows.columns if c not in ("kind", "held_out", "label", "n")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    known = {tuple(r) for r in rows.select("kind", "held_out", "label").distinct().collect()}
    models = {}
    for kind in WIDE:
        number = KINDS.index(kind)
        if not {(number, False, 0.0), (number, False, 1.0)} <= known:
            continue
        own = rows.where(F.col("kind") == number)
        learnt = own.where("not held_out")
        # Spark takes the values to split at from a sample of the rows if they outnumber the square of the bins.
        # No feature has more than 512 values, so each value is a possible split.
        bins = max(512, isqrt(learnt.count()) + 1)
        model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=bins, seed=3, weightCol="n").fit(learnt)
        score = F.floor(_as_column(model, [F.col(n) for n in names]) * 100) / 100
        steps = own.where("held_out").groupBy(score.alias("score")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all"))
        right = total = 0
        for step in steps.orderBy(F.desc("score")).collect():  # at most 101 rows
            right, total = right + step.right, total + step["all"]
            if right < PRECISION * total:
                break
            models[kind] = (model, step.score)
    return Selector(models)


def find_personal_data(docs: DataFrame, text_col: str = "text", selector: Selector | None = None) -> DataFrame:
    """``docs`` with a struct ``personal`` of the spans found, each ``(start, kind, end)`` in code points.

    ``sure`` has the spans that pass the strict checks, ``spans`` these and the
    selected candidates, both sorted by start and kind (an index in
    :data:`KINDS`).  A null or empty text has no spans.  Repeated rows are
    treated alike; the column's name gets underscores if ``docs`` has it.
    """
    selector = selector or fit(docs, text_col)
    name, text, prefix = free_name(docs, "personal"), free_name(docs, "whole_text"), free_name(docs, "matches_")
    found = docs.withColumn(text, F.coalesce(F.col(text_col), F.lit("")))
    found = _with_matches(_with_matches(found, text, PATTERNS, prefix), text, WIDE, f"{prefix}wide_")
    sure = F.array_sort(F.concat(*[_spans(k, F.filter(f"{prefix}{k}", _checked(k))) for k in KINDS]))
    found = found.withColumn(f"{prefix}sure", sure)
    places, more = F.transform(f"{prefix}sure", _place), []
    for k in WIDE:
        # The strict patterns already judged the candidates they share, under whichever kind.
        new = F.array_except(F.transform(selector.chosen(k, F.col(f"{prefix}wide_{k}")), _place), places)
        more.append(_spans(k, F.transform(new, lambda p: F.struct(
            F.shiftright(p, 31).alias("start"), (F.shiftright(p, 31) + p.bitwiseAND((1 << 31) - 1)).alias("end")))))
    spans = F.array_sort(F.concat(F.col(f"{prefix}sure"), *more))
    return found.withColumn(name, F.struct(F.col(f"{prefix}sure").alias("sure"), spans.alias("spans"))).select(*docs.columns, name)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each found span of its texts replaced by its kind in brackets, as in ``[email]``; null texts stay null.

    Overlapping spans become one, named after the first.
    """
    found = find_personal_data(docs, text_col)
    name, text = found.columns[-1], F.col(text_col)
    kinds = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    # Text between spans is copied once; a span that starts inside the last one only moves its end.
    joined = F.aggregate(F.col(f"{name}.spans"), empty, lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when((s["start"] < a["at"]), a["out"]).otherwise(F.concat(
            a["out"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
            F.element_at(kinds, s["kind"] + 1))).alias("out")),
        lambda a: F.concat(a["out"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text))))
    return found.withColumn(text_col, F.when(F.size(f"{name}.spans") > 0, joined).otherwise(text)).select(*docs.columns)
