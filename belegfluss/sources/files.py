"""Uploaded files: admitting PDFs, safe file names and page decoding.

Decoding is the only step that needs Python on the executors: a PDF
library turns bytes into pages. It runs in ``mapInPandas`` over Arrow
batches, after the admission filter and with only the needed columns,
because Spark cannot push filters through a Python stage.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from belegfluss.functions.text import strip

PAGES_SCHEMA = ("doc_id bigint, path string, decoder string, page_no int, text string, "
                "tables array<array<array<string>>>, error string")

Page = tuple[str | None, list | None]
"""(text, tables) of one decoded page."""


@pandas_udf(StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition with non-ASCII characters dropped."""
    return names.map(lambda s: None if s is None else
                     unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii"))


def safe_filename(name: Column) -> Column:
    """A file name safe to store: ASCII letters, digits, '_', '.', '-'.

    Accents are folded (ü -> u), path separators become spaces, whitespace
    runs become '_', other characters are removed, and leading or trailing
    '.' and '_' are stripped ('../../etc/x.pdf' -> 'etc_x.pdf').
    """
    s = F.translate(ascii_fold(name), "/\\", "  ")
    s = F.regexp_replace(strip(s), r"\s+", "_")
    s = F.regexp_replace(s, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(s, r"^[._]+|[._]+$", "")


def is_pdf_name(name: Column) -> Column:
    return F.lower(name).endswith(".pdf")


def scan_pdf_files(files: DataFrame) -> DataFrame:
    """Files whose name ends in .pdf in any case (empty files included),
    with a safe file name. Input columns: path, filename, length,
    modified_at. Returns path, safe_filename, length, modified_at."""
    return (files.where(is_pdf_name(F.col("filename")))
            .select("path", safe_filename(F.col("filename")).alias("safe_filename"), "length", "modified_at"))


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List an upload folder recursively as (path, filename, modified_at,
    length, content). Spark's binary file source skips empty files and
    names starting with '_' or '.', as Hadoop hides them."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.[pP][dD][fF]").load(folder))
    return df.select("path", F.element_at(F.split("path", "/"), -1).alias("filename"),
                     F.col("modificationTime").alias("modified_at"), "length", "content")


def no_library_decoder(content: bytes) -> list[Page]:
    """Decoder used when no PDF library is installed: checks the header
    and reports that the pages cannot be read."""
    if not content:
        raise ValueError("empty file")
    if not content.startswith(b"%PDF"):
        raise ValueError("not a PDF file")
    raise RuntimeError("no PDF decoder library is installed")


def default_decoder() -> tuple[str, Callable[[bytes], list[Page]]]:
    """The best available primary decoder: pypdf when installed."""
    try:
        import io

        import pypdf

        def decode(content: bytes) -> list[Page]:
            reader = pypdf.PdfReader(io.BytesIO(content))
            return [(p.extract_text() or "", None) for p in reader.pages]
        return "primary", decode
    except ImportError:
        return "primary", no_library_decoder


def decode_pdf_pages(files: DataFrame, decoder: Callable[[bytes], list[Page]] | None = None,
                     decoder_name: str | None = None) -> DataFrame:
    """Decode admitted PDFs into page rows; a failure becomes one row with
    ``error`` set (page_no 1, text and tables NULL) instead of aborting.

    ``files`` needs path and content; doc_id is xxhash64(path).
    Returns doc_id, path, decoder, page_no, text, tables, error.
    """
    name, fn = default_decoder() if decoder is None else (decoder_name or "primary", decoder)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc_id, path, content in zip(b["doc_id"], b["path"], b["content"]):
                try:
                    pages = fn(bytes(content) if content is not None else b"")
                    for i, (text, tables) in enumerate(pages):
                        out.append((doc_id, path, name, i + 1, text, tables, None))
                except Exception as e:  # a broken file must not stop the job
                    out.append((doc_id, path, name, 1, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(out, columns=["doc_id", "path", "decoder", "page_no", "text",
                                             "tables", "error"])

    src = files.where(is_pdf_name(F.col("filename"))) if "filename" in files.columns else files
    return (src.select(F.xxhash64("path").alias("doc_id"), "path", "content")
            .mapInPandas(run, PAGES_SCHEMA))
