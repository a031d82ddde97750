"""The inbox: the landing zone for bank statements and broker exports uploaded by households."""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    decode,
    expr,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    shiftleft,
    substring,
    substring_index,
    translate,
    try_validate_utf8,
    unix_millis,
    when,
)

from ledgerflow.conventions import ARCHIVE_FOLDER, NEW_FOLDER, RETRY_FOLDER
from ledgerflow.operators.relational import (
    with_global_row_number,
    skew_join,
    hint_hash_join,
)
from ledgerflow.schemas import INBOX_FILES
from ledgerflow.session import materialize, new_work_dir
from ledgerflow.sources.filesystem import (
    copy_file,
    resolve_existing_dir,
    list_files,
    literal,
)

STATEMENT_KIND = "ofx"
BROKER_EXPORT_KIND = "csv"
FILE_KINDS = (STATEMENT_KIND, BROKER_EXPORT_KIND)
INGEST_FOLDERS = (NEW_FOLDER, RETRY_FOLDER)

# File ids are based on the file's timestamp in milliseconds, left-shifted by this many bits.
_TIME_SHIFT = 21


def _decode(content: Column, encoding: str) -> Column:
    """Decode bytes as UTF-8, UTF-16 or a single-byte encoding; invalid content becomes null."""
    codec_name = codecs.lookup(encoding).name
    if codec_name.startswith("utf-8"):
        return try_validate_utf8(content.cast("string"))
    if codec_name == "utf-16":
        return when(length(content) % 2 == 0, decode(content, "UTF-16"))
    non_ascii_bytes = bytes(range(128, 256))
    decoder_cls = codecs.getincrementaldecoder(codec_name)
    decoded_chars = [
        decoder_cls("replace").decode(bytes([byte])) for byte in non_ascii_bytes
    ]
    if not all(decoded_chars):
        raise ValueError(f"unsupported encoding: {encoding}")
    latin1_text = decode(content, "ISO-8859-1")
    return translate(
        latin1_text, non_ascii_bytes.decode("latin-1"), "".join(decoded_chars)
    )


def file_kind() -> Column:
    """Return the lowercase extension of ``file_name``, or an empty string if it is unsupported."""
    return lower(regexp_extract("file_name", rf"(?i)\.({'|'.join(FILE_KINDS)})\z", 1))


@dataclass(frozen=True)
class InboxFolder:
    """An inbox on a file system, with files at ``<path>/<owner id>/<folder>/<name>``.

    If ``owner_id`` is set, it holds a single household's files at ``<path>/<folder>/<name>``.
    Files outside any folder are treated as new. ``encoding`` applies to broker exports; statements
    are always UTF-8. Old, empty and hidden files are all included.
    """

    path: str
    owner_id: int | None = None
    encoding: str = "UTF-8"

    def listing(self, spark: SparkSession) -> DataFrame:
        """List statements and exports with ``path``, time and ``length``, without reading them.

        Raises if a file is not under a household's folder, since it could not be loaded.
        """
        root = resolve_existing_dir(spark, self.path)
        relative_path = substring("path", len(root) + 2, length("path"))
        if self.owner_id is not None:
            relative_path = concat(lit(f"{self.owner_id}/"), relative_path)
        path_pattern = r"(?s)^(?:([^/]+)/)?(?:(.+)/)?([^/]+)\z"
        owner, folder, file_name = (
            regexp_extract(relative_path, path_pattern, group) for group in (1, 2, 3)
        )
        metadata_df = list_files(spark, root, depth=3).select(
            owner.try_cast("bigint").alias("owner_id"),
            when(folder == "", NEW_FOLDER).otherwise(folder).alias("folder"),
            file_name.alias("file_name"),
            col("modified").alias("received_at"),
            "path",
            "length",
        )
        files = materialize(metadata_df.filter(file_kind() != ""))
        unowned_file = files.filter("owner_id IS NULL").first()
        if unowned_file:
            raise ValueError(
                f"{unowned_file.path} lies in no household's folder; say whose it is"
            )
        return files

    def read(
        self, spark: SparkSession, folders: Sequence[str] = INGEST_FOLDERS
    ) -> DataFrame:
        """Read all statements and exports in ``folders`` as ``inbox_files`` rows."""
        return self.open(
            assign_file_ids(filter_by_folders(self.listing(spark), *folders))
        )

    def open(self, files: DataFrame, files_per_scan: int = 20_000) -> DataFrame:
        """Read only the given ``files`` (listing rows with a ``file_id``) as ``inbox_files`` rows.

        Contents are snapshotted to the shared directory, so a run sees one version of a file even
        if it changes. Spark's readers need explicit paths, passed in batches of ``files_per_scan``.
        """
        spark = files.sparkSession
        content = coalesce("content", lit(b""))
        is_export = file_kind() == BROKER_EXPORT_KIND
        text = when(is_export, _decode(content, self.encoding)).otherwise(
            _decode(content, "UTF-8")
        )
        contents_df = spark.sql("SELECT '' AS path, X'' AS content LIMIT 0")
        snapshot_dir = new_work_dir(spark)
        paths = (
            row.path
            for row in files.filter("length > 0").select("path").toLocalIterator()
        )
        while batch := list(islice(paths, files_per_scan)):
            _read_whole(spark, batch).write.parquet(snapshot_dir, mode="append")
            contents_df = spark.read.schema(contents_df.schema).parquet(snapshot_dir)
        non_empty_files_df = contents_df.join(hint_hash_join(files), "path")
        empty_files_df = files.filter("length = 0")
        all_files_df = non_empty_files_df.unionByName(
            empty_files_df, allowMissingColumns=True
        )
        return INBOX_FILES.conform(all_files_df.withColumn("content", text))


Inbox = DataFrame | InboxFolder | str


def _read_whole(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files as binary, via staged copies for names Spark skips (leading dot or underscore)."""
    staging_dir = new_work_dir(spark)
    readable_paths = []
    hidden_paths = []
    for path in paths:
        if path.rpartition("/")[2].startswith((".", "_")):
            copy_file(spark, path, f"{staging_dir}/{len(hidden_paths)}")
            readable_paths.append(f"{staging_dir}/{len(hidden_paths)}")
            hidden_paths.append(path)
        else:
            readable_paths.append(literal(path))
    copy_index = substring_index("path", "/", -1).try_cast("int")
    path = coalesce(get(lit(hidden_paths), copy_index), "path")
    return spark.read.load(readable_paths, "binaryFile").select(
        path.alias("path"), "content"
    )


def assign_file_ids(listing_df: DataFrame, after: int = 0) -> DataFrame:
    """Assign each file a ``file_id`` greater than ``after``, increasing by timestamp, then path."""
    base_id = greatest(shiftleft(unix_millis("received_at"), _TIME_SHIFT), lit(after))
    ranked_df = with_global_row_number(listing_df, ["received_at", "path"], "file_id")
    return ranked_df.withColumn("file_id", base_id + col("file_id") + 1)


def resolve_inbox_source(inbox: Inbox) -> DataFrame | InboxFolder:
    """Wrap a path in an :class:`InboxFolder` for all households; return other inputs unchanged."""
    return InboxFolder(inbox) if isinstance(inbox, str) else inbox


def read_inbox(
    spark: SparkSession, inbox: Inbox, folders: Sequence[str] = INGEST_FOLDERS
) -> DataFrame:
    """Return an inbox as ``inbox_files`` rows. On a file system, only ``folders`` are read."""
    source = resolve_inbox_source(inbox)
    return source.read(spark, folders) if isinstance(source, InboxFolder) else source


def filter_by_folders(inbox: DataFrame, *folders: str) -> DataFrame:
    """Return the statements and exports located directly in one of ``folders``."""
    return inbox.filter(col("folder").isin(*folders) & (file_kind() != ""))


def get_superseded_ids(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file that has a later file with the same owner and name."""
    key_columns = ["owner_id", "file_name"]
    versions_df = files.groupBy(*key_columns).agg(
        F.max("file_id").alias("latest"), count("*").alias("n")
    )
    duplicates_df = skew_join(
        files.select(*key_columns, "file_id"), versions_df.filter("n > 1"), key_columns
    )
    return duplicates_df.filter("file_id < latest").select("file_id")


def _add_file_metadata(files: DataFrame) -> DataFrame:
    return files.select(
        "file_id",
        "owner_id",
        "file_name",
        file_kind().alias("kind"),
        (col("folder") == RETRY_FOLDER).alias("retried"),
        expr("BIGINT(octet_length(content)) AS size_bytes"),
        expr("sha2(content, 256) AS digest"),
        "content",
    )


def get_loadable_files(inbox: DataFrame) -> DataFrame:
    """Return all statements and exports in the new and retry folders, with kind and digest."""
    return _add_file_metadata(filter_by_folders(inbox, *INGEST_FOLDERS))


def get_archived_files(inbox: DataFrame) -> DataFrame:
    """Like :func:`get_loadable_files`, but for the archive folder of already loaded files."""
    return _add_file_metadata(filter_by_folders(inbox, ARCHIVE_FOLDER))


def pending_files(inbox: DataFrame) -> DataFrame:
    """Return the loadable files, keeping only the latest for each owner and file name.

    Deduplication uses metadata only, so file contents are never sorted or aggregated.
    """
    files = filter_by_folders(inbox, *INGEST_FOLDERS)
    superseded_df = hint_hash_join(get_superseded_ids(files), at_most=files.count())
    return _add_file_metadata(files.join(superseded_df, "file_id", "anti"))


def filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given ``kind``: statements or broker exports."""
    return files.filter(col("kind") == kind)
