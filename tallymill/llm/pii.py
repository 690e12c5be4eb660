"""PII detection by weak supervision, using only DataFrame functions.

High-recall regexes generate candidate spans. Five labeling functions vote on each: one checks its
format, two use gazetteers and two use the preceding words. Expectation-maximisation estimates the
accuracy of each labeling function per PII kind, and the resulting soft labels train a span classifier
that is then applied as a column expression. Detection shuffles only the candidates, never the texts.
"""

from __future__ import annotations

import codecs
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm import weak_labels
from tallymill.llm.documents import document_key, text_or_empty
from tallymill.llm.pii_rules import (
    BASE_RULES,
    EXTENDED_RULES,
    IMPERSONAL_CUES,
    IMPERSONAL_TERMS,
    PII_RULES,
    PiiRule,
)
from tallymill.operators.columns import compute_once
from tallymill.sources.scratch import materialize

LABELING_FUNCTIONS = ("form", "gazetteer", "impersonal_term", "cue", "impersonal_cue")

_CONTEXT_CHARS = 32
_MARK, _STAND_IN = "\x01", "\x02"


@dataclass(frozen=True)
class PiiFindings:
    """``spans`` has columns ``doc_id``, ``key``, ``kind``, ``start``, ``end``, ``score`` and ``is_base``.

    Offsets are zero-based, in code points, and the end is exclusive. ``accuracies`` holds the estimated
    accuracy of each labeling function per PII kind.
    """

    documents: DataFrame
    spans: DataFrame
    accuracies: dict[str, dict[str, float]]

    def per_document(self) -> DataFrame:
        """Return each input row's ``doc_id`` and its ``spans``, sorted by rule order and then by start."""
        rule_order = F.array_position(
            F.lit([rule.name for rule in PII_RULES]), F.col("kind")
        ).alias("place")
        ordered = F.array_sort(
            F.collect_list(
                F.struct(rule_order, "start", "end", "kind", "score", "is_base")
            )
        )
        grouped = self.spans.groupBy("key").agg(
            F.transform(ordered, lambda s: s.dropFields("place")).alias("spans")
        )
        joined = self.documents.select(document_key()).join(
            materialize(grouped), "key", "left"
        )
        return joined.select(
            "key.doc_id", F.coalesce("spans", F.array()).alias("spans")
        )

    def redacted(self) -> DataFrame:
        """Return every input row with each PII span replaced by a tag for its kind, such as ``<EMAIL>``.

        Overlapping spans are merged and take the kind of the first. Other columns, regardless of name,
        and texts without spans, including nulls, are unchanged. This shuffles the texts once.
        """
        span_window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
        prev_max_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged = (
            self.spans.withColumn("opens", F.col("start") >= F.zeroifnull(prev_max_end))
            .withColumn("cover", F.count_if("opens").over(span_window))
            .groupBy("key", "cover")
            .agg(F.min("start"), F.max("end"), F.max_by("kind", "opens"))
            .toDF("key", "cover", "start", "end", "kind")
            .groupBy("key")
            .agg(
                F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias(
                    "covers"
                )
            )
        )
        columns = self.documents.columns
        aliases = [
            name if name == "text" else f"c{index}"
            for index, name in enumerate(columns)
        ]
        df = (
            self.documents.select("*", document_key())
            .toDF(*aliases, "key")
            .join(materialize(merged), "key", "left")
        )
        text = F.when(F.isnull("covers"), F.col("text")).otherwise(
            _mask_spans(F.col("text"), F.col("covers"))
        )
        return df.withColumn("text", text).select(*aliases).toDF(*columns)


def detect_pii(documents: DataFrame, threshold: float = 0.7) -> PiiFindings:
    """Detect PII spans in the full text of every document.

    Valid matches of the base rules are always reported. A match of an extended rule is added if its
    score is at least ``threshold`` and it overlaps no base span. Null and empty texts have no spans.
    Rows with the same id and text are deduplicated for training and get the same spans; a null id is
    treated like any other id. Empty input produces no spans and no accuracy estimates.
    """
    candidates = materialize(_apply_labeling_functions(_extract_candidates(documents)))
    # The collect is bounded: at most 48 vote patterns times 108 feature combinations per kind.
    patterns = defaultdict(list)
    for kind, votes, features, count in sorted(
        candidates.groupBy("kind", "votes", "traits").count().collect()
    ):
        patterns[kind].append(
            weak_labels.VotePattern(tuple(votes), tuple(features), count)
        )
    accuracies = {
        kind: weak_labels.estimate_accuracies(p, len(LABELING_FUNCTIONS))
        for kind, p in patterns.items()
    }
    weights = {
        f"{kind}:{index}:{value}": weight
        for kind, p in patterns.items()
        for (index, value), weight in weak_labels.train_classifier(
            p, accuracies[kind]
        ).items()
    }

    is_base = F.col("kind").isin([rule.name for rule in BASE_RULES])
    accepted = candidates.withColumns(
        {"score": _candidate_score(weights), "is_base": is_base}
    ).filter(
        F.when(F.col("is_base"), F.col("votes")[0] == 1).otherwise(
            F.col("score") >= threshold
        )
    )
    spans = _drop_overlapping_spans(accepted).select(
        "key.doc_id", "key", "kind", "start", "end", "score", "is_base"
    )
    return PiiFindings(
        documents,
        spans,
        {kind: dict(zip(LABELING_FUNCTIONS, a)) for kind, a in accuracies.items()},
    )


def _extract_candidates(documents: DataFrame) -> DataFrame:
    """Return every regex match as ``span``, with its ``kind``, offsets, and the text ``before`` and ``after`` it.

    One pass per pattern wraps the matches in delimiters. Splitting on the delimiter gives alternating
    gaps and matches, and a running sum of their lengths gives the offsets.
    """
    extended_pattern = "|".join(rule.pattern for rule in EXTENDED_RULES)
    patterns = [
        *(rule.pattern for rule in BASE_RULES),
        rf"(?<![\p{{L}}0-9])(?:{extended_pattern})(?![\p{{L}}0-9])",
    ]
    text = F.col("text")
    has_digit = F.col("has_digit")
    prefilters = [text.contains("@"), has_digit, has_digit, has_digit, F.lit(True)]
    splits = (
        F.when(
            prefilter,
            F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK),
        )
        for pattern, prefilter in zip(patterns, prefilters, strict=True)
    )

    def build_match(index: Column) -> Column:
        gap, span, next_gap = (F.get("pieces", index + offset) for offset in (-1, 0, 1))
        return F.struct(
            index.alias("place"),
            (F.length(gap) + F.length(span)).alias("advance"),
            span.alias("span"),
            F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(next_gap, F.lit(1)).alias("after"),
        )

    base_kind = F.get(F.lit([rule.name for rule in BASE_RULES]), F.col("search"))
    extended_kinds = (
        F.when(F.col("span").rlike(f"^(?:{rule.pattern})$"), rule.name)
        for rule in EXTENDED_RULES
    )
    clean_text = F.replace(text_or_empty(), F.lit(_MARK), F.lit(_STAND_IN))
    prepared = F.struct(
        document_key(),
        clean_text.alias("text"),
        text_or_empty().rlike("[0-9]").alias("has_digit"),
    )
    return (
        documents.select(F.inline(F.array(prepared)))
        .select("key", F.posexplode(F.array(*splits)).alias("search", "pieces"))
        .filter(F.size("pieces") > 1)
        .select(
            "key",
            "search",
            F.inline(
                F.transform(
                    F.sequence(F.lit(1), F.size("pieces") - 2, F.lit(2)), build_match
                )
            ),
        )
        .distinct()
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("key", "search").orderBy("place")),
        )
        .withColumn("start", F.col("end") - F.length("span"))
        .withColumn("kind", F.coalesce(base_kind, *extended_kinds))
    )


def _apply_labeling_functions(candidates: DataFrame) -> DataFrame:
    """Replace each candidate's text with labeling function ``votes`` and coarse features (``traits``)."""
    span = F.col("span")

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}0-9]+"), 0)

    def to_array(terms: str) -> Column:
        return F.array_remove(F.split(F.lit(terms), " "), "")

    def dispatch_by_kind(build_expr: Callable[[PiiRule], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("kind") == rule.name, build_expr(rule))
                for rule in PII_RULES
            )
        )

    def first_match_index(text: Column, patterns: Sequence[str]) -> Column:
        return F.coalesce(
            *(F.when(text.rlike(p), index) for index, p in enumerate(patterns, 1)),
            F.lit(0),
        )

    # A full-length context may start mid-word, so drop its leading word.
    context = F.regexp_replace(
        "before", rf"(?s)^(?=.{{{_CONTEXT_CHARS}}})[\p{{L}}0-9]+", ""
    )
    nearest_words = F.slice(F.reverse("context_words"), 1, 2)
    has_prefix = F.exists(
        dispatch_by_kind(lambda rule: to_array(rule.prefixes)),
        lambda p: span.startswith(p),
    )
    in_gazetteer = F.arrays_overlap(
        "span_words", dispatch_by_kind(lambda rule: to_array(rule.gazetteer))
    )
    votes = {
        "form": F.coalesce(
            dispatch_by_kind(lambda rule: rule.form(span)).cast("int") * 2 - 1, F.lit(0)
        ),
        "gazetteer": (in_gazetteer | has_prefix).cast("int"),
        "impersonal_term": -F.arrays_overlap(
            "span_words", to_array(IMPERSONAL_TERMS)
        ).cast("int"),
        "cue": F.arrays_overlap(
            "context_words", dispatch_by_kind(lambda rule: to_array(rule.cues))
        ).cast("int"),
        "impersonal_cue": -F.arrays_overlap(
            nearest_words, to_array(IMPERSONAL_CUES)
        ).cast("int"),
    }
    features = [
        first_match_index(F.col("before"), [r"""[=:"']\s?\z""", r"(\A|[.!?\n])\s*\z"]),
        first_match_index(F.col("after"), ["[\"']", "[.,;]"]),
        first_match_index(span, [r"^\P{L}+$", "[0-9]"]),
        first_match_index(span, ["^.{32}", "^.{20}", "^.{12}"]),
    ]
    return compute_once(
        candidates, {"span_words": tokenize(span), "context_words": tokenize(context)}
    ).select(
        "key",
        "kind",
        "start",
        "end",
        F.array(*(votes[name] for name in LABELING_FUNCTIONS)).alias("votes"),
        F.array(*features).alias("traits"),
    )


def _candidate_score(weights: dict[str, float]) -> Column:
    entries = ",".join(f"{feature}={weight!r}" for feature, weight in weights.items())
    weight_map = F.str_to_map(F.lit(entries), F.lit(","), F.lit("=")).cast(
        "map<string, double>"
    )
    terms = F.transform(
        F.concat("votes", "traits"),
        lambda value, index: F.try_element_at(
            weight_map, F.concat_ws(":", "kind", index, value)
        ),
    )
    margin = F.aggregate(
        F.array_compact(terms), F.lit(0.0), lambda acc, term: acc + term
    )
    return 1 / (1 + F.exp(-margin))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop extended-rule spans that overlap a base-rule span."""
    doc_window = Window.partitionBy("key")
    is_base = F.col("is_base")
    max_base_end = F.max(F.when(is_base, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_base_end > F.col("start")) | (next_base_start < F.col("end")), F.lit(False)
    )
    return spans.withColumn("overlaps", overlaps).filter(is_base | ~F.col("overlaps"))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted, disjoint ``spans`` in the text with a tag.

    The text is sliced as UTF-32, whose fixed width allows constant-time access to any code point.
    """

    def mask(utf32_text: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips a leading U+FEFF as a byte order mark, so prepend a BOM to keep the slice intact.
            content = F.substring(
                utf32_text, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), content), "UTF-32")

        def render_tag_and_gap(span: Column, index: Column) -> Column:
            gap_end = F.coalesce(
                F.get(spans, index + 1).start, F.shiftright(F.length(utf32_text), 2)
            )
            return F.concat(
                F.lit("<"),
                F.upper(span.kind),
                F.lit(">"),
                decode_slice(span.end, gap_end),
            )

        return F.concat(
            decode_slice(F.lit(0), spans[0].start),
            F.array_join(F.transform(spans, render_tag_and_gap), ""),
        )

    # The one-element array makes Spark encode a text once, not once per span.
    return F.transform(F.array(F.encode(text, "UTF-32")), mask)[0]
