"""The specification service interface used by extracts, and an implementation that replays the request log."""

from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specyard.operators.groups import newest, oldest
from specyard.schemas import REQUEST_KEY, RESPONSE_ORDER


class Service(Protocol):
    def fetch(self, requests: DataFrame, quota: int | None = None) -> DataFrame:
        """Return each row of ``requests`` once, with the response ``status``, ``body`` and number of ``attempts``.

        ``status`` is null if there was no response. A metered service sends at most ``quota`` requests. A request is
        ``cut_short`` if the quota ran out before it got all the attempts it needed, possibly before the first.
        """


@dataclass(frozen=True)
class ReplayService:
    """Replay the newest or oldest logged response for each request, to rebuild a stage without consuming quota."""

    log: DataFrame
    answer: Literal["newest", "oldest"] = "newest"

    def fetch(self, requests: DataFrame, quota: int | None = None) -> DataFrame:
        deduplicate = {"newest": newest, "oldest": oldest}[self.answer]
        responses_df = deduplicate(self.log, REQUEST_KEY, RESPONSE_ORDER).select(
            *REQUEST_KEY, "status", "body"
        )
        # Force a sort-merge join: bodies compress so well that their on-disk size could trigger an unsafe broadcast.
        joined_df = requests.join(responses_df.hint("merge"), list(REQUEST_KEY), "left")
        return joined_df.withColumns({"attempts": F.lit(1), "cut_short": F.lit(False)})
