"""The report returned by keyword jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from moodmill.operators import reports
from moodmill.operators.matching import Watchlist
from moodmill.operators.reports import ReportSubject


@dataclass(frozen=True)
class Report:
    """Lazy views of the scores stored by a single run.

    ``scored`` contains only the topics matched in this run, so a keyword without matches never
    shows stale scores. Evaluate the views before a later run overwrites those topics.
    """

    scored: DataFrame
    subject: ReportSubject
    watchlist: Watchlist

    @property
    def keywords(self) -> DataFrame:
        """Each requested keyword's status: ``ok``, ``no_match`` or ``empty_keyword``."""
        return self.watchlist.statuses(self.scored)

    @property
    def shares(self) -> DataFrame:
        """Each topic's share of positive, negative and neutral rows."""
        return reports.polarity_shares(self.scored, self.subject)

    @property
    def examples(self) -> DataFrame:
        """Each topic's five most positive and five most negative rows."""
        return reports.top_examples(self.scored, self.subject)

    @property
    def points(self) -> DataFrame:
        """Each topic's (positive, negative) score pairs, with a row count per pair."""
        return reports.score_points(self.scored)

    @property
    def summary(self) -> DataFrame:
        """Polarity shares and top examples in one table."""
        return reports.summary(self.scored, self.subject)
