"""Finding personal data by bootstrapping from identifiers whose form is certain. Built-in functions only.

Valid e-mail addresses, IP addresses, card numbers, phone numbers and credentials are the seeds. The one or two
words before and after each mention of a seed or a candidate are its *patterns*, which makes a graph between
patterns and instances. Patterns are scored by the instances they hold, confident patterns vouch for
their unknown instances, and those lend weight to further patterns. So "call me on", learnt from
international numbers, finds national ones, and these in turn teach "mobile:".

An instance counts once however often it is copied. A pattern whose slot mostly holds ordinary words,
like "the", is dropped before scoring. A discovered instance is reported wherever it occurs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import document_key, sanitized_text
from ledgerloom.llm.expressions import let
from ledgerloom.llm.identifiers import (
    SECRET,
    INDICATOR_CHARS,
    candidate_spans,
    sort_spans,
    is_secret,
    recognized_spans,
)
from ledgerloom.llm.spans import block_substring, split_into_blocks, replace_spans
from ledgerloom.operators.lookup import build_bloom_filter, lookup
from ledgerloom.workspace import materialize, materialize_and_count

_CONTEXT_CHARACTERS = 80
_PATTERN_KEYS = ["side", "cue"]
_CUES = (
    ("before", r"(\S+) ?$"),
    ("before", r"(\S+ \S+) ?$"),
    ("after", r"^\S* (\S+)"),
    ("after", r"^\S* (\S+ \S+)"),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """How readily patterns are trusted.

    A pattern needs ``min_instances`` distinct instances, and an instance in ``min_specificity`` of all its
    occurrences. Its confidence is the summed confidence of its commonest kind of instance, over one more
    than its number of instances, in which an unknown one counts ``unknown_weight``. An instance is as sure
    as its best pattern. ``max_passes`` limits how far from the seeds the meaning may drift.
    """

    min_instances: int = 3
    min_specificity: float = 0.2
    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    max_passes: int = 5


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Per row: ``doc_id``, the ``recognized`` spans, and all ``spans``, each with ``start``, ``end`` and ``kind``.

    ``seeds`` may add known identifiers as ``value`` and ``kind``, of any kind, such as customer numbers.
    A null or empty text has no spans. Rows with a null or repeated id are searched like any other.
    """
    return _with_spans(docs, seeds, settings, F.col("doc_id")).select(
        "doc_id", "recognized", "spans"
    )


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """All rows, with each span of ``text`` replaced by a tag such as ``[EMAIL]``. Other texts stay as they are."""

    def tag(span: Column, hidden: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))

    found = _with_spans(docs, seeds, settings, F.struct("*").alias("row"))
    tagged = replace_spans(F.make_valid_utf8("row.text"), F.col("spans"), tag)
    text = F.when(F.size("spans") > 0, tagged).otherwise(F.col("row.text"))
    return found.select(
        *(
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _with_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig, carried: Column
) -> DataFrame:
    """Recognized spans are found again in place, so only the discoveries have to be joined to the documents."""
    mentions = materialize(find_mentions(docs))
    candidates = mentions.filter("is_candidate").select(
        "key", "start", "end", "instance"
    )
    named = lookup(
        candidates,
        discover_identifiers(docs, mentions, seeds, settings),
        ["instance"],
        "inner",
    )
    discovered = named.groupBy("key").agg(
        F.collect_set(F.struct("start", "end", "kind")).alias("discovered")
    )
    scanned = docs.select(
        document_key().alias("key"),
        let(sanitized_text(), recognized_spans).alias("recognized"),
        carried,
    )
    spans = F.coalesce(sort_spans(F.concat("recognized", "discovered")), "recognized")
    return lookup(scanned, materialize(discovered), ["key"]).withColumn("spans", spans)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Per identifier or candidate: its document's ``key``, its span, the ``instance`` and its ``patterns``."""

    def described(span: Column, blocks: Column) -> Column:
        def words(start: Column, end: Column) -> Column:
            return F.regexp_replace(
                F.lower(block_substring(blocks, start, end)), r"\s+", " "
            )

        def patterns(context: Column) -> Column:
            cues = (
                (side, F.regexp_extract(context[side], pattern, 1))
                for side, pattern in _CUES
            )
            return F.array(
                *(
                    F.struct(F.lit(side).alias("side"), cue.alias("cue"))
                    for side, cue in cues
                )
            )

        def in_context(context: Column) -> Column:
            kind = F.coalesce(
                span.kind, F.when(is_secret(context.instance, context.before), SECRET)
            )
            named = span.withField("kind", kind).withField("instance", context.instance)
            return named.withField("patterns", patterns(context))

        parts = F.struct(
            words(span.start - _CONTEXT_CHARACTERS, span.start).alias("before"),
            words(span.start, span.end).alias("instance"),
            words(span.end, span.end + _CONTEXT_CHARACTERS).alias("after"),
        )
        return let(parts, in_context)

    def mentions(text: Column) -> Column:
        def all_spans(sure: Column) -> Column:
            both = F.concat(sure, candidate_spans(text, sure))
            return F.transform(
                both, lambda span, i: span.withField("is_candidate", i >= F.size(sure))
            )

        spans = let(recognized_spans(text), all_spans)
        return let(
            split_into_blocks(text),
            lambda blocks: F.transform(spans, lambda span: described(span, blocks)),
        )

    telling = docs.filter(F.col("text").rlike(INDICATOR_CHARS)).select(
        document_key().alias("key"), sanitized_text().alias("text")
    )
    return telling.select("key", F.inline(let(F.col("text"), mentions)))


def discover_identifiers(
    docs: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """The candidates that are identifiers: ``instance``, ``kind`` and ``confidence``; seeds have 1.

    Between equally supported kinds, the last by name wins.
    """
    sure = mentions.filter("kind IS NOT NULL").select(
        "instance", "kind", "is_candidate"
    )
    if seeds is not None:
        sure = sure.union(seeds.select(F.lower("value"), "kind", F.lit(True)).dropna())
    certain = sure.groupBy("instance").agg(
        F.max("kind").alias("seed"), F.max("is_candidate").alias("is_candidate")
    )
    graph = lookup(
        _build_pattern_edges(docs, mentions, settings),
        certain.drop("is_candidate"),
        ["instance"],
    )
    graph, open_edges = materialize_and_count(graph, "seed IS NULL")

    given = certain.filter("is_candidate").selectExpr(
        "instance", "seed AS kind", "1D AS confidence"
    )
    found, size = given.limit(0), 0
    for _ in range(settings.max_passes if open_edges else 0):
        vouched = lookup(
            graph.filter("seed IS NULL"),
            _select_confident_patterns(graph, found, settings),
            _PATTERN_KEYS,
            "inner",
        )
        best = vouched.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        before = size
        found, size = materialize_and_count(
            best.select("instance", "best.kind", "best.confidence")
        )
        if size == before:
            break
    return found.unionByName(given)


def _build_pattern_edges(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Each ``instance`` of each pattern that is supported and specific, with the pattern's ``n_instances``."""
    edges = mentions.select("instance", F.inline("patterns")).filter("cue != ''")
    edges = materialize(edges.groupBy(*_PATTERN_KEYS, "instance").count())
    patterns = edges.groupBy(*_PATTERN_KEYS).agg(
        F.count("*").alias("n_instances"), F.sum("count").alias("filled")
    )
    supported = materialize(
        patterns.filter(F.col("n_instances") >= settings.min_instances)
    )
    specific = supported.join(
        _count_cue_occurrences(docs, supported), "cue", "left"
    ).filter(
        F.col("filled")
        >= settings.min_specificity * F.greatest("occurrences", "filled")
    )
    return lookup(
        edges.drop("count"),
        specific.select(*_PATTERN_KEYS, "n_instances"),
        _PATTERN_KEYS,
        "inner",
    )


def _count_cue_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each ``cue`` of the patterns stands anywhere in the corpus."""

    def with_next(words: Column) -> Column:
        return F.arrays_zip(
            words.alias("word"), F.slice(words, 2, F.size(words)).alias("next")
        )

    pairs = docs.select(
        F.inline(let(F.split(F.lower(sanitized_text()), r"\s+"), with_next))
    ).toDF("word", "next")
    cues = pairs.selectExpr("explode(array(word, concat(word, ' ', next))) AS cue")
    return (
        build_bloom_filter(patterns, ["cue"])(cues, "cue")
        .groupBy("cue")
        .agg(F.count("*").alias("occurrences"))
    )


def _select_confident_patterns(
    graph: DataFrame, found: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """One scoring of the patterns. Confidences are added as decimals, so that the order of rows cannot matter."""
    known = lookup(graph, found, ["instance"]).filter(
        "seed IS NOT NULL OR kind IS NOT NULL"
    )
    by_kind = known.groupBy(
        *_PATTERN_KEYS, "n_instances", F.coalesce("seed", "kind").alias("kind")
    ).agg(
        F.expr("sum(CAST(coalesce(confidence, 1) AS decimal(7, 6))) AS support"),
        F.count("*").alias("n_known"),
    )
    scored = by_kind.groupBy(*_PATTERN_KEYS, "n_instances").agg(
        F.max(F.struct("support", "kind")).alias("best"),
        F.sum("n_known").alias("n_known"),
    )
    weight = (
        1 + F.col("n_known") + settings.unknown_weight * F.expr("n_instances - n_known")
    )
    scored = scored.select(
        *_PATTERN_KEYS,
        "best.kind",
        (F.col("best.support").cast("double") / weight).alias("confidence")
    )
    return scored.filter(F.col("confidence") >= settings.min_confidence)
