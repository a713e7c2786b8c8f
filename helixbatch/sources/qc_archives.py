"""Read-QC archives: one zip per run and mate, ``fastqc/<run>_<mate>_fastqc.zip``.

Each archive holds ``summary.txt`` (``STATUS<tab>module<tab>file`` lines),
at the root or inside a folder.  Opening a zip needs Python's zipfile, so the
archives are read by an Arrow-batched pandas UDF on the executors; the
archive bytes never reach the driver.  Everything after the unzip (line
splitting, verdict counts) is Spark expressions.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helixbatch.functions.shipping import ship_by_value

ship_by_value(__name__)

PATH_PATTERN = r"^fastqc/(.+)_([12])_fastqc\.zip$"
SUMMARY = "summary.txt"

_UNZIPPED = T.StructType(
    [
        T.StructField("summary", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


def _read_summary(content: bytes | None) -> tuple[str | None, str | None]:
    if content is None:
        return None, "no content"
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except Exception as exc:  # any failure to open makes the archive unreadable
        return None, f"not a zip archive: {exc}"
    with archive:
        members = [m for m in archive.infolist() if m.filename.rsplit("/", 1)[-1] == SUMMARY and not m.is_dir()]
        if not members:
            return None, "no summary.txt member"
        try:
            data = archive.read(members[0])
        except Exception as exc:  # any decompression failure makes the archive unreadable
            return None, f"summary.txt cannot be decompressed: {exc}"
    return data.decode("utf-8", errors="replace"), None


@F.pandas_udf(_UNZIPPED)
def unzip_summary(content: pd.Series) -> pd.DataFrame:
    """The text of the archive's summary.txt, or NULL and the reason it is unreadable."""
    out = [_read_summary(c) for c in content]
    return pd.DataFrame(out, columns=["summary", "error"])


def archives(qc: DataFrame) -> DataFrame:
    """Archives with run_id and mate from the path, and the unzipped summary text."""
    named = qc.select(
        "path",
        F.regexp_extract("path", PATH_PATTERN, 1).alias("run_id"),
        F.regexp_extract("path", PATH_PATTERN, 2).try_cast("int").alias("mate"),
        "content",
    ).where(F.col("path").rlike(PATH_PATTERN))
    return named.select("path", "run_id", "mate", unzip_summary("content").alias("z")).select(
        "path", "run_id", "mate", F.col("z.summary").alias("summary"), F.col("z.error").alias("error")
    )


def qc_archive_verdicts(qc: DataFrame) -> DataFrame:
    """One row per non-empty summary line of every readable archive: status and module verbatim."""
    lines = archives(qc).where(F.col("error").isNull()).select(
        "run_id", "mate", F.posexplode(F.split("summary", "\n", -1)).alias("line_idx", "line")
    )
    lines = lines.select("run_id", "mate", "line_idx", F.regexp_replace("line", r"\r\z", "").alias("line")).where(
        F.col("line") != ""
    )
    fields = F.split("line", "\t", -1)
    return lines.select("run_id", "mate", F.get(fields, 1).alias("module"), F.get(fields, 0).alias("status"), "line_idx")


def qc_archive_errors(qc: DataFrame) -> DataFrame:
    """Archives that cannot be read, with the reason."""
    return archives(qc).where(F.col("error").isNotNull()).select("path", "error")


def readable_mate1(qc: DataFrame) -> DataFrame:
    """Run ids with a readable mate-1 archive."""
    return archives(qc).where((F.col("mate") == 1) & F.col("error").isNull()).select("run_id").distinct()


def unreadable_mate1(qc: DataFrame) -> DataFrame:
    """Run ids whose mate-1 archive exists but cannot be read, with the reason."""
    return (
        archives(qc)
        .where((F.col("mate") == 1) & F.col("error").isNotNull())
        .groupBy("run_id")
        .agg(F.first("error").alias("error"))
    )


def verdict_tally(verdicts: DataFrame, mate: int = 1) -> DataFrame:
    """Per run, PASS, WARN and FAIL lines of one mate's archive (exact, case-sensitive)."""
    s = F.col("status")
    return verdicts.where(F.col("mate") == mate).groupBy("run_id").agg(
        F.count_if(s == "PASS").cast("bigint").alias("pass"),
        F.count_if(s == "WARN").cast("bigint").alias("warn"),
        F.count_if(s == "FAIL").cast("bigint").alias("fail"),
    )


def qc_tally(qc: DataFrame) -> DataFrame:
    """Per run with a readable mate-1 archive, its verdict counts (zeros when it has no lines)."""
    tally = verdict_tally(qc_archive_verdicts(qc))
    return readable_mate1(qc).join(tally, "run_id", "left").select(
        "run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pass", "warn", "fail")]
    )


def module_overview(verdicts: DataFrame) -> DataFrame:
    """Per module and mate: archives with a line for it and the status counts."""
    s = F.col("status")
    return verdicts.groupBy("module", "mate").agg(
        F.count_distinct("run_id").alias("archives"),
        F.count_if(s == "PASS").cast("bigint").alias("pass"),
        F.count_if(s == "WARN").cast("bigint").alias("warn"),
        F.count_if(s == "FAIL").cast("bigint").alias("fail"),
        F.count_if(~s.isin("PASS", "WARN", "FAIL")).cast("bigint").alias("other"),
    )


def qc_archive_runs(qc: DataFrame) -> DataFrame:
    """Run ids that have a mate-1 archive path, readable or not."""
    return qc.select(F.regexp_extract("path", r"^fastqc/(.+)_1_fastqc\.zip$", 1).alias("run_id")).where(
        F.col("run_id") != ""
    ).distinct()
