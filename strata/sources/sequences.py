"""Sequence flat files: FASTA and GenBank, read as records, not whole files.

FASTA files are read with ``>`` as the record separator, so a file splits into
records without being loaded whole and large files still split across tasks.
The text before the first ``>`` of a file (empty, or a comment) is not a
record: it is the first chunk of the split that starts at byte 0, dropped by a
per-partition step that keeps scan order (no shuffle). GenBank files are read
with the LOCUS line as the separator. Fields are extracted with
built-in string functions; CR of CRLF files is never kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ship_package


def _relative_path(root: str) -> F.Column:
    """The file path under ``root`` (scheme and root removed).

    ``root`` may carry a scheme (``file:/x``, ``file:///x``, ``hdfs://host/x``)
    or none; the file paths Spark reports always carry one.
    """
    full = F.col("_metadata.file_path")
    tail = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root.rstrip("/")).lstrip("/")
    return F.regexp_replace(full, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*" + _quote(tail) + "/", "")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def _drop_first_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop, per file, the first row read from the split starting at byte 0."""
    seen: set[str] = set()
    for batch in batches:
        files = batch.column("path").to_pylist()
        starts = batch.column("_start").to_pylist()
        keep = []
        for f, s in zip(files, starts):
            if s == 0 and f not in seen:
                seen.add(f)
                keep.append(False)
            else:
                keep.append(True)
        yield batch.filter(pa.array(keep, pa.bool_())).drop_columns(["_start"])


def fasta_chunks(spark: SparkSession, root: str) -> DataFrame:
    """One row per FASTA record of the files under ``root``: ``path``, ``chunk``
    (the record's text after its ``>``)."""
    ship_package(spark)
    raw = (spark.read.option("lineSep", ">").option("recursiveFileLookup", True).text(root)
           .select(_relative_path(root).alias("path"), F.col("value").alias("chunk"),
                   F.col("_metadata.file_block_start").alias("_start")))
    return raw.mapInArrow(_drop_first_chunk, "path string, chunk string")


def fasta_records(spark: SparkSession, root: str, join_lines: bool = False) -> DataFrame:
    """Accession and sequence of every FASTA record under ``root``.

    By default the sequence is the record's second line only (wrapped
    continuation lines are ignored); with ``join_lines`` it is every line after
    the header concatenated, plus its length.
    """
    chunks = fasta_chunks(spark, root)
    nl = F.instr("chunk", "\n")
    header = F.regexp_replace(F.when(nl == 0, F.col("chunk")).otherwise(F.substring("chunk", 1, nl - 1)),
                              "\r$", "")
    body = F.when(nl == 0, F.lit("")).otherwise(F.expr("substring(chunk, instr(chunk, '\n') + 1)"))
    accession = F.substring_index(header, " ", 1)
    if not join_lines:
        second = F.regexp_replace(F.substring_index(body, "\n", 1), "\r$", "")
        return chunks.select("path", accession.alias("accessid"), second.alias("sequenza"))
    sequence = F.regexp_replace(body, "[\r\n]", "")
    return chunks.select("path", accession.alias("accessid"), sequence.alias("sequence"),
                         F.length(sequence).alias("seq_length"))


def genbank_chunks(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``record`` (its text) of every complete GenBank record under ``root``.

    A record runs from its LOCUS line to a line ``//``; one cut off before that is left out.
    """
    raw = (spark.read.option("lineSep", "\nLOCUS").option("recursiveFileLookup", True).text(root)
           .select(_relative_path(root).alias("path"), F.split("value", r"(?m)^//[ \t\r]*$", 2).alias("_parts")))
    return (raw.where(F.size("_parts") == 2).select("path", F.col("_parts")[0].alias("record"))
            .where(F.col("record").rlike("^(LOCUS)?[ \t]")))


def genbank_records(spark: SparkSession, root: str) -> DataFrame:
    """Versioned accession and definition text of every complete GenBank record under ``root``."""
    records = genbank_chunks(spark, root)
    version = F.regexp_extract("record", r"(?m)^VERSION +(\S+)", 1)
    definition = F.regexp_extract("record", r"(?m)^DEFINITION +(.*(?:\r?\n +.*)*)", 1)
    joined = F.regexp_replace(F.regexp_replace(definition, r"\r?\n +", " "), "\r", "")
    return records.select("path", version.alias("record_id"),
                          F.regexp_replace(joined, r"\.$", "").alias("description"))


def sequence_library(spark: SparkSession, fasta_root: str, genbank_root: str) -> DataFrame:
    """One row per distinct accession and sequence over the files of both formats.

    Sequences are joined over their lines and put in upper case, so letter case,
    wrapping and format make no difference; ``records`` counts the records that
    hold the sequence. A GenBank record without VERSION has a NULL accession.
    """
    fasta = fasta_records(spark, fasta_root, join_lines=True).select(F.col("accessid").alias("accession"), "sequence")
    version = F.nullif(F.regexp_extract("record", r"(?m)^VERSION +(\S+)", 1), F.lit(""))
    origin = F.coalesce(F.get(F.split("record", r"(?m)^ORIGIN.*$", 2), F.lit(1)), F.lit(""))
    genbank = genbank_chunks(spark, genbank_root).select(
        version.alias("accession"), F.regexp_replace(origin, "[^A-Za-z]+", "").alias("sequence"))
    return (fasta.unionByName(genbank).groupBy("accession", F.upper("sequence").alias("sequence"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select("accession", "sequence", F.length("sequence").alias("seq_length"), "records"))
