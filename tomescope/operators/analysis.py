"""The analysis layer: volumes, edition flags, price per volume and risk of each staged listing.

Every step is a projection. The layer needs no shuffle, works on streams as well, and costs a
consumer only the columns that it selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tomescope.functions import products, risk, volumes
from tomescope.functions.expressions import any_of, case_when

# Where a listing's first and last volume come from, most trusted first. A range in the title outranks
# a single number in the aspects, because sellers of sets often leave just one volume there.
START_SOURCES = (
    "tier1_issue_range_start",
    "tier3_title_range_start",
    "tier1b_issue_single_volume",
    "tier2_book_title_volume",
    "tier3_title_volume",
    "tier3_title_hash_volume",
    "tier4_desc_range_start",
    "tier4_desc_volume",
)
END_SOURCES = ("tier1_issue_range_end", "tier3_title_range_end", "tier4_desc_range_end")
ASPECT_SOURCES = (
    "tier1_issue_range_start",
    "tier1b_issue_single_volume",
    "tier2_book_title_volume",
)

# Each reading of the title, and the reading of the description that should agree with it.
TITLE_DESCRIPTION_COLUMN_PAIRS = {
    "tier3_title_volume": "tier4_desc_volume",
    "tier3_title_range_start": "tier4_desc_range_start",
    "tier3_title_range_end": "tier4_desc_range_end",
}

CONFIDENCE_LEVELS = ("low", "medium", "high")


def _usable_tier_value(source: str) -> Column:
    """A tier's value. The description speaks only for listings whose title holds no digit."""
    if source.startswith("tier4"):
        return when(~volumes.DIGIT.found_in(col("title")), col(source))
    return col(source)


def resolve_volume_source() -> Column:
    """The name of the tier column that supplies `volume_number`; null when none does."""
    return case_when(
        (_usable_tier_value(source).isNotNull(), source) for source in START_SOURCES
    )


def has_volume_conflict() -> Column:
    """Whether title and description both name a volume, or both a range, and differ."""
    differences = any_of(
        col(title) != col(description)
        for title, description in TITLE_DESCRIPTION_COLUMN_PAIRS.items()
    )
    return coalesce(differences, lit(False))


def with_aspect_volumes(staged: DataFrame) -> DataFrame:
    """Add what the aspects say about the volumes."""
    return staged.withColumns(
        volumes.aspect_volumes(col("aspect_issue_number"), col("aspect_book_title"))
    )


def with_text_volumes(cleaned: DataFrame, hash_volumes: bool = True) -> DataFrame:
    """Add what title and description say about the volumes. Without `hash_volumes`, '#6' names no volume."""
    tiers = volumes.title_volumes(col("title")) | volumes.description_volumes(
        col("description")
    )
    if not hash_volumes:
        tiers["tier3_title_hash_volume"] = lit(None).cast("double")
    return cleaned.withColumns(tiers)


def with_edition_flags(staged: DataFrame) -> DataFrame:
    """Flag lots, special editions and side stories."""
    title = col("title")
    return staged.withColumns(
        {
            "aspect_suggests_lot": products.suggests_lot(col("aspect_unit_of_sale")),
            "is_special_edition": products.is_special_edition(title),
            "boxset_side_story_edition_included": products.set_includes_side_story(
                col("is_boxset"), col("description")
            ),
            "standalone_side_story_edition": products.is_standalone_side_story(title),
        }
    )


def with_resolved_volume(tiered: DataFrame) -> DataFrame:
    """Settle on one volume or range, say how far to trust it, and flag a contradicting description."""
    resolved = tiered.withColumns(
        {
            "volume_number": coalesce(*map(_usable_tier_value, START_SOURCES)),
            "volume_number_end": coalesce(*map(_usable_tier_value, END_SOURCES)),
        }
    )
    confidence = (
        when(volumes.VOLUME_LIST.found_in(col("title")), "low")
        .when(coalesce(*ASPECT_SOURCES).isNotNull(), "high")
        .when(col("volume_number").isNotNull(), "medium")
        .otherwise("low")
    )
    return resolved.withColumns(
        {"volume_confidence": confidence, "title_desc_mismatch": has_volume_conflict()}
    )


def _is_boxset_with_range() -> Column:
    return col("is_boxset") & col("volume_number_end").isNotNull()


def with_volume_pricing(resolved: DataFrame) -> DataFrame:
    """Add the price per volume and the number of volumes sold.

    A reversed range counts as one volume, but keeps its negative price per volume, which marks the
    set as suspiciously cheap.
    """
    start = col("volume_number")
    end = col("volume_number_end")
    price = col("price")
    span = end - start + 1
    return resolved.withColumns(
        {
            "price_per_volume": when(
                _is_boxset_with_range(), try_divide(price, span)
            ).otherwise(price),
            "volume_count": when(end > start, span).otherwise(1.0),
        }
    )


def with_text_risk(cleaned: DataFrame) -> DataFrame:
    """Add `text_risk_score`, which needs only the cleaned texts and the condition."""
    score = risk.text_risk_score(col("title"), col("description"), col("condition"))
    return cleaned.withColumn("text_risk_score", score)


def with_risk(priced: DataFrame) -> DataFrame:
    """Add both risk scores, their total and its category."""
    price_score = risk.price_risk_score(
        col("price"), col("condition"), _is_boxset_with_range(), col("price_per_volume")
    )
    total = col("text_risk_score") + col("price_risk_score")
    scored = with_text_risk(priced).withColumn("price_risk_score", price_score)
    return scored.withColumns(
        {"total_risk_score": total, "risk_category": risk.risk_category(total)}
    )


def add_analysis_columns(staged: DataFrame, hash_volumes: bool = True) -> DataFrame:
    """Add every column of the analysis layer; no row is added or dropped."""
    flagged = with_edition_flags(
        with_text_volumes(with_aspect_volumes(staged), hash_volumes)
    )
    return with_risk(with_volume_pricing(with_resolved_volume(flagged)))
