"""Days on which a quiet paying account turns busy, found with state per account.

The state of an account is its number of transactions on each recent day.  New
rows of a day can change the verdict on that day and on the seven after it, so
these are judged again and sent on; the table downstream keeps the last verdict
per account and day.  A count goes once the watermark has passed the last day
that it can still have a part in.

Most accounts have a few rows, far less work than a call of the state function
takes.  So accounts are dealt into buckets by a hash of their name, and each
call brings the accounts of one bucket up to date.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DAY_MS = 86_400_000
BUCKETS = 1024
JUDGED = "nameOrig string, day_no int, txn_count bigint, prior_mean double, flagged boolean"


def judged_days(rows: DataFrame, lookback_days: int = 7, ratio: float = 3.0, min_count: int = 3) -> DataFrame:
    """``nameOrig, day, txn_count, prior_mean, flagged`` of every account-day that new rows have a part in.

    ``rows`` is a stream with a watermark on ``event_time`` and one row per
    transaction.  The rule is that of
    :func:`txnscore.operators.windows.frequency_spikes`.  Rows reach the state
    in Arrow batches of account and day alone, so a busy account needs no more
    memory than a quiet one.
    """

    def judge(_: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        names, days, known = state.get if state.exists else ([], [], [])
        counts = Counter(dict(zip(zip(names, days), known)))
        fresh: Counter = Counter()
        for batch in batches:
            fresh.update(zip(batch["nameOrig"].tolist(), batch["day_no"].tolist()))
        counts.update(fresh)
        out = []
        for name, day in sorted({(name, d + k) for name, d in fresh for k in range(lookback_days + 1)} & counts.keys()):
            count, prior = counts[name, day], sum(counts[name, day - k] for k in range(1, lookback_days + 1)) / lookback_days
            out.append((name, day, count, prior, count >= min_count and count > ratio * prior))
        oldest = state.getCurrentWatermarkMs() // DAY_MS - lookback_days
        kept = [(name, day, count) for (name, day), count in counts.items() if day >= oldest]
        state.update(tuple([row[i] for row in kept] for i in range(3)))
        last = max([*[day for _, day, _ in kept], oldest + lookback_days])
        state.setTimeoutTimestamp(int(last + lookback_days + 1) * DAY_MS)
        yield pd.DataFrame(out, columns=["nameOrig", "day_no", "txn_count", "prior_mean", "flagged"])

    day_no = F.floor(F.unix_seconds("event_time") / 86400).cast("int")
    dated = rows.select("nameOrig", "event_time", day_no.alias("day_no"), F.pmod(F.xxhash64("nameOrig"), F.lit(BUCKETS)).alias("bucket"))
    judged = dated.groupBy("bucket").applyInPandasWithState(
        judge, JUDGED, "names array<string>, days array<int>, counts array<bigint>", "append", GroupStateTimeout.EventTimeTimeout
    )
    return judged.select("nameOrig", F.date_from_unix_date("day_no").alias("day"), "txn_count", "prior_mean", "flagged")
