"""Personal data, found by bootstrapping from seed entities with built-in expressions alone.

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The words around them induce
lexical patterns such as "reach me _". Patterns and identifier-like instances form a bipartite graph, whose two sides
score each other in turn. Patterns that end up trusted mark identifiers of forms that no rule describes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    exists,
    explode,
    flatten,
    forall,
    format_string,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from tomescope.functions.expressions import bind, case_when
from tomescope.llm import bloom
from tomescope.llm.columns import (
    join_stats,
    with_row_id,
    pack_columns,
    text_update_columns,
    unpack_columns,
    text_or_empty,
)
from tomescope.llm.stop_words import STOP_WORDS
from tomescope.operators.ordering import first_per_key
from tomescope.operators.relational import join_salted
from tomescope.sources.scratch import materialize

# The seed kinds. Possessive repeats and look-behinds keep Java's matcher linear and off the stack on long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_PATTERNS, DISCOVERED_KIND)

# What a pattern may extract: a token of five characters or more with a digit, an underscore or an at sign.
_CANDIDATE_PATTERN = r"(?<![\w.@/+-])(?=[A-Za-z./+-]*+[0-9_@])[\w.@/+-]{4,}\w"
_REQUIRED_CHARS = {"email": "@", "phone": "+"}
_CONTEXT_CHARS = 48
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class BootstrapSettings:
    """A pattern's score is the summed confidence of its distinct instances over their number plus `smoothing`.

    It is trusted from `min_score` on, if `min_support` of its instances are known. Seeds have confidence 1; any other
    instance has `damping` times the best score of its trusted patterns, so that confidence fades with every hop.
    """

    iterations: int = 3
    min_support: int = 5
    min_score: float = 0.7
    smoothing: float = 2.0
    damping: float = 0.95


def detect_pii(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    known: DataFrame | None = None,
) -> DataFrame:
    """One row per input row: `doc_id` and `spans`, a list of (kind, start, end) in the order of `KINDS`, then start.

    Offsets count code points, and ends are exclusive. Seeds are the leftmost non-overlapping matches of each kind that
    pass its check: IP parts up to 255, 13 to 19 card digits that pass Luhn, 9 to 15 phone digits. Seeds of different
    kinds may overlap; discovered spans overlap none. `known` may list further seed identifiers in a column `value`.

    Null and empty texts have no spans, and long texts are searched whole in linear time. Equal texts and repeated rows
    get equal spans and count as evidence once. Ids play no part, and other columns are ignored. No rows give no rows.
    """
    scanned = with_row_id(_scan(docs))
    spans = _detect_spans(scanned, settings, known)
    found = join_salted(
        scanned.drop("matches"), spans, ["digest"], spread_by="row", how="left"
    )
    by_kind = sort_array(
        transform(
            "spans", lambda span: struct(span["kind"], span["start"], span["end"])
        )
    )
    named = transform(by_kind, lambda span: span.withField("kind", _kind_name(span)))
    return found.select("doc_id", coalesce(named, array()).alias("spans"))


def redact_pii(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    known: DataFrame | None = None,
) -> DataFrame:
    """All rows, with each span of `find_personal_data` replaced by its kind in brackets, such as `[EMAIL]`.

    Overlapping spans become one placeholder. `n_chars`, if present, follows the new text. Other columns, and rows
    without spans, stay as they are; such rows pass through without a shuffle.
    """
    spans = _detect_spans(materialize(_scan(docs)), settings, known)
    rows = docs.select(pack_columns(docs.columns), _text_digest())
    suspects, clean = bloom.build_membership_filter(spans, xxhash64("digest")).split(
        rows, xxhash64("digest")
    )
    marked = join_salted(
        with_row_id(suspects), spans, ["digest"], spread_by="row", how="left"
    )
    redacted = when(
        col("spans").isNotNull(), _redact_spans(col("carried.text"), col("spans"))
    )
    marked = marked.withColumn("redacted", redacted)
    changes = text_update_columns(docs, col("redacted"))
    return clean.select(unpack_columns(docs.columns)).union(
        marked.select(unpack_columns(docs.columns, changes))
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _kind_name(span: Column) -> Column:
    return array(*map(lit, KINDS))[span["kind"]]


def _scan(docs: DataFrame) -> DataFrame:
    """The one pass of regular expressions over the texts. What it keeps is far smaller than they are."""
    text = text_or_empty()
    kinds = [
        _extract_matches(text, kind, pattern)
        for kind, pattern in (
            SEED_PATTERNS | {DISCOVERED_KIND: _CANDIDATE_PATTERN}
        ).items()
    ]
    matches = when(text.rlike("[0-9_@]"), flatten(array_compact(array(*kinds))))
    return docs.select("doc_id", _text_digest(), matches.alias("matches"))


def _extract_matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern with the text next to them; `advance` is the distance from the previous one's end."""

    def describe(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, at: struct(
                lit(KINDS.index(kind)).alias("kind"),
                at.alias("place"),
                value.alias("value"),
                (length(gaps[at]) + length(value)).alias("advance"),
                substring_index(right(gaps[at], lit(_CONTEXT_CHARS)), "\n", -1).alias(
                    "before"
                ),
                substring_index(left(gaps[at + 1], lit(_CONTEXT_CHARS)), "\n", 1).alias(
                    "after"
                ),
            ),
        )

    def located(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind(split(text, pattern), lambda gaps: describe(values, gaps)),
        )

    return when(
        text.contains(_REQUIRED_CHARS.get(kind, "")),
        bind(regexp_extract_all(text, lit(pattern), 0), located),
    )


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, at: Column) -> Column:
        return (
            when(at % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), weighted)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    checks = {
        "ip": forall(
            split(value, r"\."),
            lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
        ),
        "card": when(length(digits).between(13, 19), _passes_luhn(digits)).otherwise(
            False
        ),
        "phone": length(digits).between(9, 15),
    }
    return case_when(
        [(kind == KINDS.index(name), check) for name, check in checks.items()], True
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """The one and two words on either side, within the line. Stop words alone make no pattern."""

    def nearest(side: Column, expression: str, template: str) -> Column:
        words = regexp_extract(
            trim(regexp_replace(lower(side), r"\P{L}+", " ")), expression, 0
        )
        telling = exists(split(words, " "), lambda word: ~word.isin("", *STOP_WORDS))
        return when(telling, format_string(template, words))

    patterns = [
        nearest(before, r"\S+$", "%s _"),
        nearest(before, r"\S+ \S+$", "%s _"),
        nearest(after, r"^\S+", "_ %s"),
        nearest(after, r"^\S+ \S+", "_ %s"),
    ]
    return array_compact(array(*patterns))


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Per distinct text, its valid seeds and the candidates that overlap none of them."""
    texts = first_per_key(
        scanned.filter(size("matches") > 0), ["digest"], [col("doc_id")]
    )
    up_to_here = Window.partitionBy("digest").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum("advance").over(
        up_to_here.partitionBy("digest", "kind").orderBy("place")
    )
    placed = texts.select("digest", inline("matches")).withColumn("end", end)
    valid = placed.filter(_is_valid(col("kind"), col("value"))).withColumns(
        {
            "start": col("end") - length("value"),
            "seed": col("kind") < len(SEED_PATTERNS),
        }
    )

    earlier, later = (
        up_to_here.orderBy(order("start"), desc("seed")) for order in (asc, desc)
    )
    overlaps = (F.max(when(col("seed"), col("end"))).over(earlier) > col("start")) | (
        F.min(when(col("seed"), col("start"))).over(later) < col("end")
    )
    apart = valid.withColumn("overlaps", overlaps).filter(
        col("seed") | ~col("overlaps").eqNullSafe(True)
    )
    patterns = _context_patterns(col("before"), col("after"))
    return with_row_id(
        apart.select(
            "digest",
            "kind",
            "start",
            "end",
            "value",
            "seed",
            patterns.alias("patterns"),
        )
    )


def _bootstrap_patterns(
    uses: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Score patterns and instances in turn, until no further pattern gains trust or the iterations are used up."""
    edges = materialize(uses.select("pattern", "value").distinct())
    seeds = seeds.select("value", lit(1.0).alias("confidence"))
    confidences = seeds
    trusted = edges.select("pattern").limit(0)
    n_trusted = 0
    for _ in range(settings.iterations):
        instances = confidences.groupBy("value").agg(
            F.max("confidence").alias("confidence")
        )
        votes = join_salted(
            edges, instances, ["value"], spread_by="pattern", how="left"
        )
        scores = votes.groupBy("pattern").agg(
            (F.sum("confidence") / (count("*") + settings.smoothing)).alias("score"),
            count("confidence").alias("support"),
        )
        reliable = (col("score") >= settings.min_score) & (
            col("support") >= settings.min_support
        )
        trusted = materialize(scores.filter(reliable))
        n_before, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_before:
            break
        extracted = join_stats(edges, trusted, "pattern", spread_by="value")
        confidences = seeds.union(
            extracted.select("value", col("score") * settings.damping)
        )
    return trusted.select("pattern")


def _detect_spans(
    scanned: DataFrame, settings: BootstrapSettings, known: DataFrame | None
) -> DataFrame:
    """Per `digest`, its `spans` by start; `covered` is how far the spans before one reach."""
    mentions = _extract_mentions(scanned)
    seeds = mentions.filter("seed")
    if known is not None:
        listed = join_salted(
            mentions, known.select("value").distinct(), ["value"], spread_by="row"
        )
        seeds = materialize(seeds.unionByName(listed))
    uses = mentions.withColumn("pattern", explode("patterns"))
    trusted = _bootstrap_patterns(uses, seeds, settings)
    discovered = join_stats(
        uses.filter(~col("seed")), trusted, "pattern", spread_by="row"
    )

    order = ("start", "kind", "end")
    spans = (
        seeds.select("digest", *order)
        .union(discovered.select("digest", *order))
        .repartition("digest")
        .distinct()
    )
    earlier = (
        Window.partitionBy("digest")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("covered", coalesce(F.max("end").over(earlier), lit(0)))
    return materialize(
        spans.groupBy("digest").agg(
            sort_array(collect_list(struct(*order, "covered"))).alias("spans")
        )
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Cuts the text as UTF-32, where finding an offset takes constant time however many spans there are."""

    def rebuild(wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = substring(
                wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

        def lead_up(span: Column) -> Column:
            placeholder = format_string("[%s]", upper(_kind_name(span)))
            gap = between(span["covered"], span["start"])
            return when(span["start"] >= span["covered"], concat(gap, placeholder))

        tail = between(array_max(spans["end"]), length(text))
        return concat(array_join(transform(spans, lead_up), ""), tail)

    return bind(encode(text, "UTF-32"), rebuild)
