"""Pairing transfers that leave one account with those that arrive in another."""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAIR = "ledger_id long, amount decimal(18,2), out_export_id long, out_row_no int, out_date date, in_export_id long, in_row_no int, in_date date, status string"


def pair_transfers(outgoing: DataFrame, incoming: DataFrame, max_days: int = 5) -> DataFrame:
    """One row per pair, and one per transfer missing on the other side.

    Both tables have ``ledger_id, amount`` (positive), ``date, export_id, row_no``. In
    their order, outgoing transfers each take the first free arrival of the same amount
    that is dated up to ``max_days`` after them. Since both sides are in order of date,
    that is the same as giving each arrival to the first transfer still waiting: the
    sorted lines are read once, and only transfers of the last ``max_days`` are held.
    """
    line = ["ledger_id", "amount", "date", "arrives", "export_id", "row_no"]
    side = lambda rows, arrives: rows.withColumn("arrives", F.lit(arrives)).select(line)
    lines = side(outgoing, False).union(side(incoming, True))
    names = [c.split()[0] for c in _PAIR.split(", ")]

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, waiting, out = None, deque(), []

        def alone(sent) -> None:
            out.append((*group, *sent, None, None, None, "not arrived"))

        for batch in batches:
            for ledger, amount, date, arrives, export, row in batch.itertuples(index=False):
                if (ledger, amount) != group:
                    while waiting:
                        alone(waiting.popleft())
                    group = (ledger, amount)
                while waiting and waiting[0][2] < date - dt.timedelta(days=max_days):
                    alone(waiting.popleft())
                if not arrives:
                    waiting.append((export, row, date))
                elif waiting:
                    out.append((*group, *waiting.popleft(), export, row, date, "matched"))
                else:
                    out.append((*group, None, None, None, export, row, date, "no source"))
            yield frame(out)
            out.clear()
        while waiting:
            alone(waiting.popleft())
        yield frame(out)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        table = pd.DataFrame(rows, columns=names, dtype=object)
        return table.astype({c: "Int64" for c in names if c.endswith(("_id", "_no"))})

    return lines.repartition("ledger_id", "amount").sortWithinPartitions(line).mapInPandas(pair, _PAIR)
