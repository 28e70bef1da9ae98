"""Factor-file archives: unzip each landed download into numbered text lines.

A landed row carries a ZIP archive (``body``) and the name of its text member.
Unpacking runs in ``mapInPandas``: every archive is opened inside the task
that holds its row, so the archives never pass through the driver and the
work spreads with the number of files.  Everything after unpacking (finding
the data lines, splitting the fixed-width fields, parsing numbers) is done
with built-in Spark string functions.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame

LINE_SCHEMA = "file_id bigint, line_no int, line string, error string"


def _lines_of(body, member) -> tuple[list[str], str | None]:
    try:
        with zipfile.ZipFile(io.BytesIO(bytes(body))) as archive:
            text = archive.read(member).decode("latin-1")
    except (zipfile.BadZipFile, zlib.error, KeyError, OSError, EOFError, ValueError, TypeError,
            RuntimeError) as exc:  # RuntimeError: encrypted or packed by an unknown method
        return [], f"unreadable_archive: {type(exc).__name__}"
    if text == "":
        return [], None
    lines = text.split("\n")
    if text.endswith("\n"):
        lines = lines[:-1]
    return [ln[:-1] if ln.endswith("\r") else ln for ln in lines], None


def _unzip_batches(batches):
    for pdf in batches:
        file_ids, line_nos, lines, errors = [], [], [], []
        for file_id, member, body in zip(pdf["file_id"], pdf["member"], pdf["body"]):
            text_lines, error = _lines_of(body, member)
            if error is not None:
                file_ids.append(file_id)
                line_nos.append(None)
                lines.append(None)
                errors.append(error)
                continue
            for no, line in enumerate(text_lines, start=1):
                file_ids.append(file_id)
                line_nos.append(no)
                lines.append(line)
                errors.append(None)
        yield pd.DataFrame({"file_id": pd.Series(file_ids, dtype="int64"),
                            "line_no": pd.Series(line_nos, dtype="Int32"),
                            "line": pd.Series(lines, dtype="object"),
                            "error": pd.Series(errors, dtype="object")})


def unzip_lines(files: DataFrame) -> DataFrame:
    """``(file_id, line_no, line, error)``: one row per text line of each archive,
    or one row with ``error`` set for an archive that cannot be read."""
    return files.select("file_id", "member", "body").mapInPandas(_unzip_batches, LINE_SCHEMA)
