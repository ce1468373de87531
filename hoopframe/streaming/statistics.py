"""Streaming jobs for CSV ingestion, statistics aggregation and corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from hoopframe.jobs.corrections import (
    open_stats_table,
    get_latest_updates,
    apply_updates,
)
from hoopframe.operators.careers import CAREER_MEASURES, displayed
from hoopframe.operators.csv_parsing import (
    REJECTED_COLUMNS,
    STATS_LAYOUT,
    CsvLayout,
    parse_lines,
    get_max_file_rank,
)
from hoopframe.operators.leaders import TOP_SCORERS, contenders, rank_in_seasons
from hoopframe.operators.ranking import with_running_total
from hoopframe.operators.requests import select_players
from hoopframe.sources.files import number_lines, stream_csv_text
from hoopframe.sources.schemas import ddl
from hoopframe.sources.tables import run_concurrently
from hoopframe.sources.workspace import materialize, join_path
from hoopframe.streaming.runner import (
    BatchPartitionedTable,
    StreamingTable,
    create_empty_batch,
    start,
    filter_by_batch_keys,
    upsert_changes,
)

# Low bits of a chunk ID reserved for the chunk index. The high bits hold the micro-batch ID.
CHUNK_BITS = 24


class IncrementalLoad:
    """Manages the ``accepted`` and ``rejected`` tables that a streaming load writes under ``output``."""

    def __init__(
        self, spark: SparkSession, output: str, layout: CsvLayout = STATS_LAYOUT
    ) -> None:
        table_path = join_path(output, layout.table)
        self.layout = layout
        self.accepted = BatchPartitionedTable(
            spark, table_path, StructType.fromDDL(ddl(layout.columns))
        )
        self.rejected = BatchPartitionedTable(
            spark, f"{table_path}_rejected", StructType.fromDDL(ddl(REJECTED_COLUMNS))
        )

    def append(self, lines_df: DataFrame, batch_id: int) -> None:
        """Parse and append complete files. Row IDs continue from the latest non-empty batch."""
        max_file_ranks = (
            get_max_file_rank(df, self.layout) for df in self.accepted.before(batch_id)
        )
        accepted_df, rejected_df = parse_lines(
            lines_df, self.layout, earlier_files=next(filter(None, max_file_ranks), 0)
        )
        write_rejected = partial(self.rejected.write, rejected_df, batch_id)
        run_concurrently(
            lines_df.sparkSession,
            partial(self.accepted.write, accepted_df, batch_id),
            write_rejected,
        )


def ingest_file_stream(
    spark: SparkSession,
    input_dir: str,
    output: str,
    layout: CsvLayout = STATS_LAYOUT,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingTable:
    """Ingest each new CSV file in ``input_dir`` exactly once, writing invalid lines to the rejected table."""
    loader = IncrementalLoad(spark, output, layout)

    def write_batch(text_df: DataFrame, batch_id: int) -> None:
        loader.append(materialize(number_lines(text_df, layout.source)), batch_id)

    query = start(
        stream_csv_text(spark, input_dir, files_per_batch),
        write_batch,
        loader.accepted.folder,
        interval,
    )
    return StreamingTable(query, loader.accepted.read)


def ingest_line_stream(
    lines_df: DataFrame,
    output: str,
    layout: CsvLayout = STATS_LAYOUT,
    interval: str | None = None,
    lines_per_commit: int = 100_000_000,
) -> StreamingTable:
    """Like ``ingest_file_stream``, for a stream of ``csv_lines`` in which no file spans micro-batches.

    A backlog is committed in chunks of complete files, about ``lines_per_commit`` lines each, so an interruption
    loses at most one chunk of work. Do not change ``lines_per_commit`` when restarting an interrupted load.
    """
    loader = IncrementalLoad(lines_df.sparkSession, output, layout)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for chunk_id, chunk_df in enumerate(
            _split_into_chunks(batch_df, lines_per_commit), start=batch_id << CHUNK_BITS
        ):
            if not (loader.accepted.has(chunk_id) and loader.rejected.has(chunk_id)):
                loader.append(chunk_df, chunk_id)

    query = start(
        lines_df.filter(col("source") == layout.source),
        write_batch,
        loader.accepted.folder,
        interval,
    )
    return StreamingTable(query, loader.accepted.read)


def _split_into_chunks(lines_df: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Split the input deterministically into file ID ranges of about ``chunk_size`` lines."""
    if lines_df.count() <= chunk_size:
        return [lines_df]
    line_counts_df = with_running_total(
        lines_df.groupBy("file_id").agg(expr("count(*) AS n")),
        [],
        ["file_id"],
        "n",
        "total",
    )
    ranges_df = line_counts_df.groupBy(expr(f"(total - n) DIV {int(chunk_size)}")).agg(
        F.min("file_id"), F.max("file_id")
    )
    return [
        lines_df.filter(col("file_id").between(min_id, max_id))
        for _, min_id, max_id in sorted(ranges_df.collect())
    ]


def maintain_career_stats(
    stats: DataFrame, output: str, interval: str | None = None
) -> StreamingTable:
    """Incrementally upsert ``career_stats``. Per-player state is a few sums and at most one entry per season."""
    careers_df = (
        select_players(stats)
        .groupBy("player")
        .agg(
            expr("count(*) AS stat_rows"),
            expr("bigint(size(collect_set(season))) AS seasons"),
            *(expr(f"avg({name}) AS {name}") for name in CAREER_MEASURES),
        )
    )
    formatted_df = careers_df.select(
        "player", "stat_rows", "seasons", *map(displayed, CAREER_MEASURES)
    )
    return upsert_changes(
        formatted_df, join_path(output, "career_stats"), ["player"], interval
    )


def maintain_top_scorers(
    stats: DataFrame,
    bios: DataFrame,
    output: str,
    limit: int = TOP_SCORERS,
    interval: str | None = None,
) -> StreamingTable:
    """Update ``top_scorers`` by ranking each micro-batch together with the previous leaderboards, the only state."""
    scores_df = stats.filter("season IS NOT NULL").select(
        "season", "stat_id", "player", "team", "pts"
    )
    empty_df = rank_in_seasons(
        contenders(create_empty_batch(scores_df), bios, limit), "pts", limit
    )
    leaderboards = BatchPartitionedTable.like(
        empty_df, join_path(output, "top_scorers")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_leaders_df = next(leaderboards.before(batch_id), empty_df).drop("rank")
        candidates_df = contenders(
            batch_df, filter_by_batch_keys(batch_df, bios, "player"), limit
        ).unionByName(previous_leaders_df)
        leaderboards.write(rank_in_seasons(candidates_df, "pts", limit), batch_id)

    return StreamingTable(
        start(scores_df, write_batch, leaderboards.folder, interval),
        lambda: next(leaderboards.before(), empty_df),
    )


def apply_corrections(
    stats: DataFrame, updates: DataFrame, output: str, interval: str | None = None
) -> StreamingTable:
    """Apply streaming updates, possibly duplicated or out of order, to a stored copy of the static ``stats``.

    Uses merge-on-read: each micro-batch only appends its latest updates to ``corrections``. They can be compacted
    into the stored copy with ``merge_updates`` at any time without changing query results.
    """
    open_stats_table(stats, output)
    change_log = BatchPartitionedTable.like(updates, join_path(output, "corrections"))
    query = start(
        updates,
        lambda batch_df, batch_id: change_log.write(
            get_latest_updates(batch_df), batch_id
        ),
        change_log.folder,
        interval,
    )
    return StreamingTable(
        query, lambda: apply_updates(open_stats_table(stats, output), change_log.read())
    )
