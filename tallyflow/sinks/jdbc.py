"""Relational-database sinks.

:func:`write_jdbc` appends through Spark's JDBC writer (batched inserts, one
connection per partition). :func:`upsert_rows` replaces rows by key through
any DB-API driver, one connection per partition, in batches; it suits
update-mode stream output, where a group's new total must replace its old
one and a replayed batch must leave one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000, partitions: int | None = None, column_types: str | None = None) -> None:
    """Append rows to ``table`` over JDBC, ``batch_size`` rows per round trip,
    with at most ``partitions`` concurrent connections."""
    w = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    if partitions:
        w = w.option("numPartitions", str(partitions))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def upsert_rows(
    df: DataFrame,
    connect: Callable[[], object],
    table: str,
    keys: Sequence[str],
    batch_size: int = 500,
    placeholder: str = "?",
) -> None:
    """Upsert rows by ``keys`` into ``table`` through a DB-API connection.

    Each partition opens one connection from ``connect()``, deletes the keys
    it is about to write and inserts the new rows, in batches, committing
    once per batch; a replay rewrites the same keys.
    """
    cols = list(df.columns)
    key_cols = list(keys)
    where = " AND ".join(f"({k} = {placeholder} OR ({k} IS NULL AND {placeholder} IS NULL))" for k in key_cols)
    delete_sql = f"DELETE FROM {table} WHERE {where}"
    insert_sql = f"INSERT INTO {table} ({', '.join(cols)}) VALUES ({', '.join(placeholder for _ in cols)})"
    key_idx = [cols.index(k) for k in key_cols]

    def send(rows: Iterable) -> None:
        conn = connect()
        try:
            cur = conn.cursor()
            pending: list[tuple] = []

            def flush() -> None:
                cur.executemany(delete_sql, [tuple(r[i] for i in key_idx for _ in range(2)) for r in pending])
                cur.executemany(insert_sql, pending)
                conn.commit()

            for r in rows:
                pending.append(tuple(r))
                if len(pending) >= batch_size:
                    flush()
                    pending = []
            if pending:
                flush()
        finally:
            conn.close()

    df.foreachPartition(send)
