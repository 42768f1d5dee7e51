"""Render rankings as text reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
)

from eventlens.functions.times import format_utc_timestamp


@dataclass(frozen=True)
class ReportLayout:
    """Format strings for the ``heading`` (time) and ``line`` (rank, key, count), plus a footer."""

    heading: str
    line: str
    footer: str

    def render(self, ranking: DataFrame, key: str) -> DataFrame:
        """Render a top-N ranking as one ``report`` per ``window_end``."""
        entry = struct(
            "rank", format_string(self.line, "rank", key, "cnt").alias("line")
        )
        lines = sort_array(collect_list(entry))["line"]
        heading = format_string(self.heading, format_utc_timestamp("window_end"))
        report = concat_ws("\n", heading, lines, lit(self.footer))
        return ranking.groupBy("window_end").agg(report.alias("report"))
