"""Column specifications for the tables the jobs understand.

A :class:`MeasureSpec` names one numeric measure, the name its raw export
header uses, and the inclusive range a clean value must fall in.  A
:class:`TableSpec` groups the descriptive columns and the measures of one
kind of table.  ``NUTRITION`` is the product nutrition preset.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MeasureSpec:
    """A numeric measure: table name, raw header name, inclusive bounds."""

    name: str
    header: str
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class TableSpec:
    """Descriptive columns and measures of one kind of table."""

    meta: tuple[str, ...]
    measures: tuple[MeasureSpec, ...]

    @property
    def features(self) -> list[str]:
        return [m.name for m in self.measures]

    @property
    def columns(self) -> list[str]:
        return [*self.meta, *self.features]

    @property
    def required_headers(self) -> list[str]:
        """Names a raw export file header must carry."""
        return [*self.meta, *(m.header for m in self.measures)]


# Product nutrition: two descriptive columns and six measures per 100 g.
# Bounds are inclusive: energy 0-1000 kcal; fat, carbohydrates, sugars and
# proteins 0-100 g; salt 0-20 g.  Raw exports call the energy column
# "energy-kcal_100g"; tables and outputs use "energy_kcal_100g".
NUTRITION = TableSpec(
    meta=("product_name", "brands"),
    measures=(
        MeasureSpec("energy_kcal_100g", "energy-kcal_100g", 0.0, 1000.0),
        MeasureSpec("fat_100g", "fat_100g", 0.0, 100.0),
        MeasureSpec("carbohydrates_100g", "carbohydrates_100g", 0.0, 100.0),
        MeasureSpec("sugars_100g", "sugars_100g", 0.0, 100.0),
        MeasureSpec("proteins_100g", "proteins_100g", 0.0, 100.0),
        MeasureSpec("salt_100g", "salt_100g", 0.0, 20.0),
    ),
)

# The export columns a raw tab-separated product file is scanned into, in
# output order.
EXPORT_COLUMNS = (
    "code",
    "product_name",
    "brands",
    "categories_tags",
    "countries_tags",
    "created_t",
    "energy_kcal_100g",
    "fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
)

# Header spellings that fill a differently named output column.
HEADER_ALIASES = {"energy_kcal_100g": "energy-kcal_100g"}

# Order line measures used by the clustering benchmark; no bounds.
LINEITEM = TableSpec(
    meta=(),
    measures=(
        MeasureSpec("l_quantity", "l_quantity"),
        MeasureSpec("l_extendedprice", "l_extendedprice"),
        MeasureSpec("l_discount", "l_discount"),
        MeasureSpec("l_tax", "l_tax"),
    ),
)

# Clustering defaults: number of clusters and the seed shared by sampling and
# the k-means fit.
DEFAULT_K = 5
DEFAULT_SEED = 42
