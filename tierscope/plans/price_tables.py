"""The price job's frames, built once and shared by every table that needs them.

``PriceTables`` is lazy: each attribute is a DataFrame plan, and nothing but
the latest round and the market medians runs before a caller writes or collects
one. Frames used by several outputs are
defined once, so Spark reuses their exchanges within a query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.operators import compare, current, history, outliers
from tierscope.operators.clean import clean_offers
from tierscope.operators.history import LOOKBACK_ROUNDS
from tierscope.plans.workspace import output_dir


class PriceTables:
    """Cleaned offers through to current prices and last-quarter ranges.

    ``latest`` may be given as an int or a Column. Left out, it is collected
    once, on first use, as a single value on the driver and used as a literal:
    every plan then filters on a constant that Catalyst folds and pushes down,
    instead of re-planning a subquery over the cleaned offers in each branch.
    ``limits`` are the outlier thresholds of :func:`outliers.is_kept` and
    :func:`outliers.is_audited`, where they differ from the defaults. With
    ``base_year``, rounds count on across New Year, and so does the window.
    """

    def __init__(
        self,
        offers: DataFrame,
        *,
        lookback: int = LOOKBACK_ROUNDS,
        latest: Column | int | None = None,
        limits: dict[str, float] | None = None,
        base_year: int | None = None,
    ):
        self.offers = offers
        self.base_year = base_year
        self.limits = limits or {}
        self.lookback = lookback
        self._latest = latest

    @classmethod
    def from_clean(cls, clean: DataFrame, **options) -> "PriceTables":
        """Tables over offers that are already cleaned, such as a stored cleaned table."""
        tables = cls(clean, **options)
        tables.__dict__["clean"] = clean
        return tables

    def only_parts(self, parts: DataFrame) -> "PriceTables":
        """The same tables for the part numbers in ``parts`` alone, scored and priced without the rest.

        Markets and listings never span parts, so the rows left are unchanged;
        the latest round is still that of all offers.
        """
        wanted = parts.select(F.col("part").alias("__wanted")).distinct()
        clean = self.clean.join(wanted, F.col("part") == F.col("__wanted"), "left_semi")
        return PriceTables.from_clean(clean, lookback=self.lookback, latest=self.latest, limits=self.limits)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_offers(self.offers, self.base_year)

    @property
    def latest(self) -> Column | int:
        if self._latest is None:
            value = self.clean.agg(F.max("round_no")).first()[0]
            self._latest = F.lit(None).cast("int") if value is None else int(value)
        return self._latest

    def resolve_latest(self) -> Column | int:
        """Fix the latest round now, before several threads build plans from these tables."""
        return self.latest

    def _latest_col(self) -> Column:
        v = self.latest
        return v if isinstance(v, Column) else F.lit(v)

    @cached_property
    def quotes(self) -> DataFrame:
        return outliers.quote_price_stats(self.clean)

    @cached_property
    def medians(self) -> DataFrame:
        return outliers.market_medians(self.quotes)

    @cached_property
    def stored_medians(self) -> DataFrame:
        """The market medians as a table in the shared folder, written on first use.

        Every later table reads the medians, so computing them once and cutting
        their lineage also spares recomputing them when an executor is lost.
        Read from a table, both sides of the join with them are shuffled for
        it alone, and Spark can split a market that holds much of the feed.
        """
        spark = self.offers.sparkSession
        path = output_dir(spark, "market_medians")
        self.medians.write.parquet(path)
        return spark.read.schema(self.medians.schema).parquet(path)

    @cached_property
    def scores(self) -> DataFrame:
        return outliers.quote_scores(self.quotes, self.stored_medians)

    @cached_property
    def audit(self) -> DataFrame:
        return outliers.outlier_audit(self.scores, **self.limits)

    @cached_property
    def kept(self) -> DataFrame:
        """Kept offers of every round."""
        return outliers.kept_offers(self.clean, self.stored_medians, **self.limits)

    @cached_property
    def kept_window(self) -> DataFrame:
        """Kept offers of the history window only; markets never span rounds, so
        cutting the cleaned offers first leaves every window quote's score unchanged."""
        window = self.clean.where(F.col("round_no") >= self._latest_col() - self.lookback)
        return outliers.kept_offers(window, self.stored_medians, **self.limits)

    @cached_property
    def current_offers(self) -> DataFrame:
        return current.current_offers(self.kept_window, self.latest)

    @cached_property
    def history_offers(self) -> DataFrame:
        return history.history_offers(self.kept_window, self.latest, self.lookback)

    @cached_property
    def window_offers(self) -> DataFrame:
        """Distinct kept offers of the window; current prices and the history grid both read
        them, so one exchange serves both."""
        return history.distinct_offers(self.history_offers)

    @cached_property
    def current_prices(self) -> DataFrame:
        """Current points from the distinct window offers of the latest round; repeated
        offers give the same points, so deduplicating them first changes nothing."""
        return current.current_prices(self.window_offers.where(F.col("round_no") == self._latest_col()))

    @cached_property
    def history_points(self) -> DataFrame:
        return history.priced_grid(self.window_offers, F.col("round_no") == self._latest_col())

    @cached_property
    def price_ranges(self) -> DataFrame:
        return history.price_ranges(self.history_points)

    @cached_property
    def current_with_history(self) -> DataFrame:
        return compare.current_with_history(self.current_prices, self.price_ranges)
