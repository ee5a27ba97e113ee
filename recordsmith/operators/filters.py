"""The dashboard's filters as one step that runs before any report over businesses and reviews."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.coerce import strip_ws_col as strip_ws


@dataclass(frozen=True)
class Filters:
    """Each filter that is not None must hold. State, city and category take one value or several, of which
    any will do. Stars and dates are those of reviews; `max_stars` is included and `date_to` excluded."""

    state: str | Collection[str] | None = None
    city: str | Collection[str] | None = None
    category: str | Collection[str] | None = None
    min_stars: float | None = None
    max_stars: float | None = None
    date_from: str | None = None
    date_to: str | None = None


def _any_of(wanted: str | Collection[str]) -> list[str]:
    return [wanted] if isinstance(wanted, str) else list(wanted)


def matching_businesses(b: DataFrame, f: Filters) -> DataFrame:
    """Business rows in one of the states and cities that list one of the categories."""
    for column, wanted in (("state", f.state), ("city", f.city)):
        if wanted is not None:
            b = b.where(F.col(column).isin(_any_of(wanted)))
    if f.category is not None:
        b = b.where(F.exists("categories", lambda c: strip_ws(c).isin(_any_of(f.category))))
    return b


def matching_reviews(r: DataFrame, f: Filters) -> DataFrame:
    """Reviews with stars in the range, written within the dates."""
    if f.min_stars is not None:
        r = r.where(F.col("stars") >= f.min_stars)
    if f.max_stars is not None:
        r = r.where(F.col("stars") <= f.max_stars)
    if f.date_from is not None:
        r = r.where(F.col("date") >= F.lit(f.date_from).cast("timestamp_ntz"))
    if f.date_to is not None:
        r = r.where(F.col("date") < F.lit(f.date_to).cast("timestamp_ntz"))
    return r


def of_matching_businesses(rows: DataFrame, b: DataFrame, f: Filters) -> DataFrame:
    """Rows whose business_id has a matching business row; all rows when no filter is on businesses."""
    if f.state is None and f.city is None and f.category is None:
        return rows
    return rows.join(matching_businesses(b, f).select("business_id").distinct(), "business_id", "left_semi")


def filtered(b: DataFrame, r: DataFrame, f: Filters) -> tuple[DataFrame, DataFrame]:
    """The business rows and the reviews that any report should see under the filters."""
    return matching_businesses(b, f), of_matching_businesses(matching_reviews(r, f), b, f)
