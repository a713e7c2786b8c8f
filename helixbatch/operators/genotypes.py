"""Genotypes of a cohort from its mapped reads, and what they say about runs and base qualities.

Sites are found on the pile-up of all runs.  Only reads over a site then give
observations, so the second pass sends few rows, and each run's genotype is the
most probable number of copies of the other base, given how far each
observation can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixbatch.functions.code_points import code_points
from helixbatch.functions.shipping import ship_by_value
from helixbatch.operators.mapping import reverse_complement
from helixbatch.operators.pileup import BASES, differing_sites
from helixbatch.operators.read_qc import PHRED_OFFSET
from helixbatch.sources.genome import CHUNK, chunk_windows

ship_by_value(__name__)

MIN_QUALITY = 20
SITE = ["contig", "pos"]


def reads_on_genome(placed: DataFrame, reads: DataFrame) -> DataFrame:
    """Uniquely placed reads with bases and qualities in the genome's direction: run_id, read_id, mate, contig, pos, seq, qual."""
    sure = placed.where(F.col("mapq") == 60).select("run_id", "read_id", "mate", "contig", "pos", "strand")
    forward = F.col("strand") == "+"
    return sure.join(reads, ["run_id", "read_id", "mate"]).select(
        "run_id", "read_id", "mate", "contig", "pos",
        F.when(forward, F.col("seq")).otherwise(reverse_complement(F.col("seq"))).alias("seq"),
        F.when(forward, F.col("qual")).otherwise(F.reverse("qual")).alias("qual"),
    )


def trusted_bases(seq: pd.Series, qual: pd.Series) -> pd.Series:
    """Bases with those of low quality replaced by N."""
    codes, starts = code_points(seq)
    low = code_points(qual)[0] < PHRED_OFFSET + MIN_QUALITY
    text = np.where(low, ord("N"), codes).astype("<u4").tobytes().decode("utf-32-le")
    ends = np.append(starts[1:], len(codes))
    return pd.Series([text[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], dtype=object)


def cohort_sites(aligned: DataFrame, chunks: DataFrame, min_reads: int = 2, min_share: float = 0.2) -> DataFrame:
    """Positions where the cohort varies: contig, pos, ref, alt (the most observed other base) and share of alt."""
    masked = aligned.withColumn("seq", F.pandas_udf(trusted_bases, "string")("seq", "qual")).withColumn("cigar", F.concat(F.length("qual").cast("string"), F.lit("M")))
    found = differing_sites(masked.where(F.length("qual") > 0), chunks, min_reads, min_share)
    best = Window.partitionBy(*SITE).orderBy(F.desc("alt_reads"), "alt")  # at most three rows each
    share = F.col("alt_reads") / (F.col("ref_reads") + F.col("alt_reads"))
    return found.withColumn("_place", F.row_number().over(best)).where("_place = 1").select(*SITE, "ref", "alt", share.alias("share"))


def call_genotypes(aligned: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and run with a trusted observation of ref or alt: counts, most probable genotype and its probability."""
    first, last = (F.floor(p / CHUNK).cast("long") for p in (F.col("pos") - 1, F.col("pos") + F.length("seq") - 2))
    touched = aligned.where(F.length("seq") > 0).select("run_id", "contig", F.col("pos").alias("start"), "seq", "qual", F.explode(F.sequence(first, last)).alias("chunk"))
    over = touched.join(sites.withColumn("chunk", F.floor((F.col("pos") - 1) / CHUNK).cast("long")), ["contig", "chunk"])
    over = over.where((F.col("pos") >= F.col("start")) & (F.col("pos") < F.col("start") + F.length("seq")))
    place = (F.col("pos") - F.col("start") + 1).cast("int")
    seen = over.select("run_id", *SITE, "ref", "alt", "share", F.substr("seq", place, F.lit(1)).alias("base"), (F.ascii(F.substr("qual", place, F.lit(1))) - PHRED_OFFSET).alias("q"))
    seen = seen.where((F.col("q") >= MIN_QUALITY) & F.col("base").isin(F.col("ref"), F.col("alt")))
    is_alt, wrong = F.col("base") == F.col("alt"), F.pow(F.lit(10.0), -F.col("q") / 10)
    none = F.sum(F.when(is_alt, F.log(wrong)).otherwise(F.log1p(-wrong)))
    both = F.sum(F.when(is_alt, F.log1p(-wrong)).otherwise(F.log(wrong)))
    sums = seen.groupBy("run_id", *SITE, "ref", "alt", "share").agg(F.count_if(~is_alt).alias("ref_reads"), F.count_if(is_alt).alias("alt_reads"), none.alias("l0"), (F.count("*") * F.log(F.lit(0.5))).alias("l1"), both.alias("l2"))
    share, impossible = F.col("share"), F.lit(float("-inf"))
    priors = [F.pow(1 - share, F.lit(2)), 2 * share * (1 - share), share * share]
    sums = sums.withColumns({f"l{g}": F.when(p > 0, F.col(f"l{g}") + F.log(p)).otherwise(impossible) for g, p in enumerate(priors)}).withColumn("top", F.greatest("l0", "l1", "l2"))
    near = F.col("top") - 1e-9  # equally probable ones differ by rounding only
    genotype = F.when(F.col("l0") >= near, 0).when(F.col("l1") >= near, 1).otherwise(2)
    weights = [F.exp(F.col(f"l{g}") - F.col("top")) for g in range(3)]
    return sums.select("run_id", *SITE, "ref", "alt", "ref_reads", "alt_reads", genotype.alias("genotype"), (1 / (weights[0] + weights[1] + weights[2])).alias("probability"))


def compare_runs(genotypes: DataFrame, names: DataFrame) -> DataFrame:
    """Every two runs with common sites: how many, how far their genotypes agree, and whether they are named as one sample.

    names: run_id and sample_name, one row per run; null and UNKNOWN name no sample.
    """
    sides = [genotypes.select(*SITE, F.col("run_id").alias(f"run_{s}"), F.col("genotype").alias(f"genotype_{s}")) for s in "ab"]
    apart = F.abs(F.col("genotype_a") - F.col("genotype_b")) / 2
    pairs = sides[0].join(sides[1], SITE).where("run_a < run_b").groupBy("run_a", "run_b").agg(F.count("*").alias("sites"), F.avg(1 - apart).alias("agreement"))
    named = names.where("sample_name <> 'UNKNOWN'")
    for s in "ab":
        pairs = pairs.join(named.select(F.col("run_id").alias(f"run_{s}"), F.col("sample_name").alias(f"sample_{s}")), f"run_{s}", "left")
    return pairs.select("run_a", "run_b", (F.col("sample_a") == F.col("sample_b")).alias("same_sample"), "sites", "agreement")


def quality_calibration(aligned: DataFrame, chunks: DataFrame, sites: DataFrame) -> DataFrame:
    """Per run, mate and base quality: how many bases differ from the genome, and the quality that this share stands for.

    Sites where the cohort varies are left out: their bases are set to N first.
    """
    places = sites.groupBy("contig", (F.floor((F.col("pos") - 1) / CHUNK) * CHUNK + 1).cast("long").alias("start")).agg(F.collect_list("pos").alias("places"))
    hidden = F.aggregate(F.coalesce("places", F.array().cast("array<long>")), F.col("seq"), lambda seq, p: F.overlay(seq, F.lit("N"), (p - F.col("start") + 1).cast("int"), F.lit(1)))
    masked = chunks.join(places, ["contig", "start"], "left").select("contig", "start", hidden.alias("seq"))
    # a read is cut where chunks meet, so reads of any length are compared
    first, last = (F.floor(p / CHUNK).cast("long") for p in (F.col("pos") - 1, F.col("pos") + F.length("seq") - 2))
    parts = aligned.where(F.length("seq") > 0).select("run_id", "mate", "contig", "pos", "seq", "qual", F.explode(F.sequence(first, last)).alias("chunk")).withColumn("start", F.col("chunk") * CHUNK + 1)
    parts = parts.join(masked.withColumnRenamed("seq", "ref"), ["contig", "start"])
    begin = F.greatest(F.col("pos"), F.col("start"))
    length = F.least(F.col("pos") + F.length("seq"), F.col("start") + F.length("ref")) - begin

    def part(text: str, start: str):
        return F.substr(text, (begin - F.col(start) + 1).cast("int"), length.cast("int")).alias(text)

    shape = "run_id string, mate int, quality int, bases long, mismatches long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            codes, starts = code_points(frame["seq"])
            quality, ref = (code_points(frame[c])[0] for c in ("qual", "ref"))
            seen, there = (BASES[np.minimum(x, 255)] for x in (codes, ref))
            runs, names = pd.factorize(pd.MultiIndex.from_frame(frame[["run_id", "mate"]]))
            own = np.repeat(runs, np.diff(np.append(starts, len(codes))))
            good = (seen < 4) & (there < 4)
            keys, which = np.unique(own[good] * (1 << 21) + quality[good], return_inverse=True)
            wrong = np.bincount(which, seen[good] != there[good], len(keys))
            for key, n, bad in zip(keys.tolist(), np.bincount(which, minlength=len(keys)), wrong, strict=True):
                spot = (*names[key >> 21], (key & ((1 << 21) - 1)) - PHRED_OFFSET)
                totals[spot] = totals.get(spot, 0) + np.array([n, int(bad)])
        rows = [(run, int(mate), quality, int(n), int(bad)) for (run, mate, quality), (n, bad) in totals.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()], strict=True)], names=["run_id", "mate", "quality", "bases", "mismatches"])

    counted = parts.select("run_id", "mate", part("seq", "pos"), part("qual", "pos"), part("ref", "start")).mapInArrow(count, shape)
    sums = counted.groupBy("run_id", "mate", "quality").agg(F.sum("bases").alias("bases"), F.sum("mismatches").alias("mismatches"))
    return sums.withColumn("observed_quality", -10 * F.log10((F.col("mismatches") + 1) / (F.col("bases") + 2)))
