"""Detect personal data (PII) by bootstrapping from known formats, using only DataFrame operations.

E-mail addresses, IP addresses, card numbers and phone numbers are matched by regex. They are the
seeds for learning ``context_patterns`` such as ``reach me at {}``. Any value matched by a
high-confidence pattern is reported as an ``identifier``, even if no regex covers its format.

Long alphanumeric strings also act as seeds, but are reported only inside such a pattern, because
context is needed to distinguish a secret key from a harmless checksum.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeharvest import cluster
from placeharvest.llm import context_patterns, documents
from placeharvest.llm.documents import DOC_KEY, key_columns, text_or_empty

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
_KEY_LIKE = "key-like"

# Maps each kind to a cheap prefilter and the full regex. Lookbehinds and possessive quantifiers
# don't affect matches, but ensure linear time and avoid stack overflows on long alphanumeric runs.
_PII_PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": (r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": ("[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+"),
    "phone": (r"\+", r"\+[0-9][ ().0-9-]+[0-9]"),
    _KEY_LIKE: (
        "[0-9]",
        r"(?<!\w)(?=\w{20})(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w++",
    ),
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class PersonalDataResult(NamedTuple):
    """Materialised output of ``find_personal_data``.

    ``findings`` has ``doc_id``, ``text_hash`` and ``spans`` for each document with personal data.
    Spans are structs of ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive),
    sorted by start and then by kind in ``SEED_KINDS`` order. Seeds of different kinds may overlap;
    discovered spans never do. ``patterns`` has each accepted ``pattern`` and its ``confidence``.
    """

    findings: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 3,
    seeds: DataFrame | None = None,
    context_tokens: int = 3,
) -> PersonalDataResult:
    """Find known PII formats, plus identifiers discovered in up to ``iterations`` bootstrap rounds.

    ``seeds`` is an optional table of extra ``value``s known to be personal or secret. See
    ``context_patterns.bootstrap_patterns`` for the other parameters. Only distinct values count, so
    duplicated passages don't bias the patterns. Duplicate rows yield one finding; null and empty
    texts yield none.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    matches = cluster.stash(_find_pattern_matches(docs).filter(_is_valid_match()))
    seed_values = matches.select("value")
    seed_values = (
        seed_values if seeds is None else seed_values.union(seeds.select("value"))
    )
    learned = context_patterns.bootstrap_patterns(
        docs, seed_values, context_tokens, iterations, min_confidence, min_support
    )
    discovered = context_patterns.find_matching_spans(docs, learned, context_tokens)
    discovered = discovered.withColumn("kind", F.lit(DISCOVERED_KIND))
    spans = (
        matches.filter(F.col("kind") != _KEY_LIKE)
        .select(discovered.columns)
        .union(discovered)
    )
    return PersonalDataResult(
        cluster.stash(_collect_document_spans(_drop_spans_overlapping_seeds(spans))),
        learned.patterns,
    )


def personal_data_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with an empty list if no PII was found."""
    spans = F.coalesce("spans", F.array()).alias("spans")
    return documents.left_join_on_key(docs.select(*key_columns()), findings).select(
        "doc_id", spans
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return all rows with each span replaced by a placeholder for its kind, such as ``<email>``."""

    def mask_spans(spans: Column) -> Column:
        def build_redacted_text(chars: Column) -> Column:
            def get_text_before(index: Column, start: Column) -> Column:
                # Spans of one kind don't overlap, but a long one may cover several of other kinds.
                prev_end = F.coalesce(F.get(spans, index - 1)["reach"], F.lit(0))
                length = F.greatest(start - prev_end, F.lit(0))
                return F.array_join(F.slice(chars, prev_end + 1, length), "")

            def render_segment(span: Column, index: Column) -> Column:
                return F.concat(
                    get_text_before(index, span["start"]),
                    F.lit("<"),
                    span["kind"],
                    F.lit(">"),
                )

            trailing_text = get_text_before(F.size(spans), F.size(chars))
            return F.concat(
                F.array_join(F.transform(spans, render_segment), ""), trailing_text
            )

        return documents.bind_once(F.split("text", ""), build_redacted_text)

    return documents.update_text(docs, findings, "spans", mask_spans)


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Return every PII regex match with its ``kind``, ``value``, ``start`` and ``end``.

    Spark doesn't return match offsets, so they are computed as a running sum of the lengths of the
    matches and the gaps between them.
    """
    text = text_or_empty()
    matches_by_kind = (
        F.when(
            text.rlike(prefilter),
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all(text, F.lit(regex), 0).alias("values"),
                F.split(text, regex).alias("gaps"),
            ),
        )
        for kind, (prefilter, regex) in _PII_PATTERNS.items()
    )

    def build_match_struct(value: Column, index: Column) -> Column:
        advance = F.length(F.get("gaps", index)) + F.length(value)
        return F.struct(
            index.alias("n"), value.alias("value"), advance.alias("advance")
        )

    end = (
        F.sum("advance")
        .over(Window.partitionBy(*DOC_KEY, "kind").orderBy("n"))
        .cast("int")
    )
    return (
        docs.select(
            *key_columns(), F.inline(F.array_compact(F.array(*matches_by_kind)))
        )
        .select(*DOC_KEY, "kind", F.inline(F.transform("values", build_match_struct)))
        .distinct()
        .repartition(*DOC_KEY)
        .withColumns({"start": end - F.length("value"), "end": end})
    )


def _is_valid_match() -> Column:
    """Return whether a match passes the validation rules for its kind."""
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    passes_luhn = F.call_function("luhn_check", digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & passes_luhn)
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _drop_spans_overlapping_seeds(spans: DataFrame) -> DataFrame:
    """Drop discovered spans that overlap a seed span, keeping all seed spans."""
    is_seed = F.col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy(*DOC_KEY)
    seed_end = F.max(F.when(is_seed, F.col("end"))).over(doc_window.orderBy("start"))
    seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (seed_end > F.col("start")) | (seed_start < F.col("end"))
    return spans.withColumn("stays", is_seed | ~overlaps.eqNullSafe(True)).filter(
        "stays"
    )


def _collect_document_spans(mentions: DataFrame) -> DataFrame:
    """Collect each document's spans in order. ``reach`` is the running maximum of ``end``."""
    kind_rank = F.array_position(F.lit([*SEED_KINDS, DISCOVERED_KIND]), F.col("kind"))
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", kind_rank)
    span = F.struct(
        "kind", "start", "end", F.max("end").over(doc_window).alias("reach")
    )
    numbered = mentions.select(
        *DOC_KEY, F.row_number().over(doc_window).alias("n"), span.alias("span")
    )
    spans = F.sort_array(F.collect_list(F.struct("n", "span")))["span"]
    return numbered.groupBy(*DOC_KEY).agg(spans.alias("spans"))
