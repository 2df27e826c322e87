"""Stateless threshold alerts on a stream (or a batch: the same expressions apply)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def threshold_alerts(frame: DataFrame, value: str, limit: float, keep: Sequence[str],
                     ok: str = "safe", alert: str = "critical", message: str | None = None,
                     message_columns: Sequence[str] = ()) -> DataFrame:
    """Rows with a non-null ``value``, labelled ``ok`` when value <= limit, else ``alert``.

    No state is kept, so each micro-batch is labelled on its own and the
    stream's output equals the batch result over the same rows. With
    ``message``, a ``format_string`` pattern filled from ``message_columns``
    (``status`` may be among them) is added as a ``message`` column.
    """
    labelled = F.when(F.col(value) <= F.lit(limit), ok).otherwise(alert)
    out = frame.filter(F.col(value).isNotNull()).select(*keep, value, labelled.alias("status"))
    if message is not None:
        out = out.withColumn("message", F.format_string(message, *[F.col(c) for c in message_columns]))
    return out
