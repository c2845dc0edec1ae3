"""Python code that runs inside executor tasks (``mapInPandas``).

These are the only places where Python touches rows: zip expansion and
HTTP fetches.  The module is pickled by value, so
executors do not need the package installed; functions here may only refer to
the standard library, pandas and each other.
"""

from __future__ import annotations

import hashlib
import io
import re
import urllib.error
import urllib.request
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _open_zip(content: bytes | None) -> zipfile.ZipFile:
    if content is None:
        raise ValueError("no content")
    return zipfile.ZipFile(io.BytesIO(bytes(content)))


def _intact_zip(content: bytes | None) -> zipfile.ZipFile | None:
    """The archive, if every member's CRC is right."""
    try:
        archive = _open_zip(content)
        return archive if archive.testzip() is None else None
    except Exception:  # any failure means the archive cannot be read as zip
        return None


def expand_zips(with_content: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Expand ``archive, content`` rows into one row per non-directory member.

    Output ``archive, member, size, md5, content, error``.  An unreadable
    archive gives one row with a null member and the error; an empty archive
    gives none.  Member names are values only and never used as paths.
    One output batch per archive keeps memory bounded by the largest archive.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["archive"], pdf["content"]):
                rows: dict[str, list] = {k: [] for k in ("archive", "member", "size", "md5", "content", "error")}
                try:
                    archive = _open_zip(content)
                    for info in archive.infolist():
                        if info.is_dir():
                            continue
                        digest = hashlib.md5()
                        chunks = [] if with_content else None
                        size = 0
                        with archive.open(info) as member:  # fails at the end if the CRC is wrong
                            while chunk := member.read(1 << 20):
                                digest.update(chunk)
                                size += len(chunk)
                                if chunks is not None:
                                    chunks.append(chunk)
                        rows["archive"].append(name)
                        rows["member"].append(info.filename)
                        rows["size"].append(size)
                        rows["md5"].append(digest.hexdigest())
                        rows["content"].append(b"".join(chunks) if chunks is not None else None)
                        rows["error"].append(None)
                except Exception as exc:  # one bad member makes the whole archive unreadable
                    rows = {"archive": [name], "member": [None], "size": [None], "md5": [None], "content": [None], "error": [f"{type(exc).__name__}: {exc}"]}
                if rows["archive"]:
                    out = pd.DataFrame(rows)
                    out["size"] = out["size"].astype("Int64")
                    yield out

    return run


def expand_zip_lines(
    chunk_rows: int, suffix: str | None
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Stream the ``\\n``-separated lines of every readable member of each archive.

    Output ``archive, member, line_no, line``.  Members are read as streams,
    so memory stays bounded by ``chunk_rows`` lines whatever the member size.
    A final ``\\n`` does not start another line; invalid UTF-8 is replaced.
    Unreadable archives and directory entries give nothing; with ``suffix``
    only members whose name ends with it are read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["archive"], pdf["content"]):
                archive = _intact_zip(content)
                if archive is None:
                    continue
                for info in archive.infolist():
                    if info.is_dir() or (suffix is not None and not info.filename.endswith(suffix)):
                        continue
                    rows: list[tuple[int, str]] = []
                    with archive.open(info) as member:
                        for number, raw in enumerate(member, start=1):
                            text = raw[:-1] if raw.endswith(b"\n") else raw
                            rows.append((number, text.decode("utf-8", errors="replace")))
                            if len(rows) >= chunk_rows:
                                yield _line_frame(name, info.filename, rows)
                                rows = []
                    if rows:
                        yield _line_frame(name, info.filename, rows)

    return run


def _archive_file(path: str):
    """A seekable file on any file system that Arrow knows; a plain path is a local one."""
    from pyarrow import fs

    system, inside = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    return system.open_input_file(inside)


def zip_directories() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The members named by each archive's directory; nothing is decompressed.

    Output ``archive, member, position, size, error``.  An archive without a readable directory
    gives one row with the error.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for pdf in batches for p in pdf["archive"]):
            try:
                with _archive_file(path) as file, zipfile.ZipFile(file) as archive:
                    rows = [(path, m.filename, i, m.file_size, None) for i, m in enumerate(archive.infolist()) if not m.is_dir()]
            except Exception as exc:  # recorded, the other archives go on
                rows = [(path, None, None, None, f"{type(exc).__name__}: {exc}")]
            out = pd.DataFrame(rows, columns=["archive", "member", "position", "size", "error"])
            yield out.astype({"position": "Int64", "size": "Int64"})

    return run


def zip_lines_of_members(chunk_rows: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The lines of single members (``archive, member, position``), read straight from the archives.

    Output ``archive, member, position, line_no, line, error``.  A member that breaks off, or whose
    CRC is wrong, ends with a row that has only the error.
    """

    def lines_of(path: str, name: str, position: int) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        number = 0
        try:
            with _archive_file(path) as file, zipfile.ZipFile(file) as archive:
                with archive.open(archive.infolist()[position]) as member:
                    for number, raw in enumerate(member, start=1):
                        rows.append((number, raw.removesuffix(b"\n").decode("utf-8", errors="replace"), None))
                        if len(rows) >= chunk_rows:
                            yield frame(path, name, position, rows)
                            rows = []
        except Exception as exc:  # recorded, the other members go on
            rows.append((None, None, f"{type(exc).__name__}: {exc}"))
        if rows:
            yield frame(path, name, position, rows)

    def frame(path: str, name: str, position: int, rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["line_no", "line", "error"]).astype({"line_no": "Int64"})
        out.insert(0, "archive", path)
        out.insert(1, "member", name)
        out.insert(2, "position", position)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, name, position in zip(pdf["archive"], pdf["member"], pdf["position"]):
                yield from lines_of(path, name, int(position))

    return run


def _line_frame(archive: str, member: str, rows: list[tuple[int, str]]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "archive": [archive] * len(rows),
            "member": [member] * len(rows),
            "line_no": pd.array([r[0] for r in rows], dtype="int64"),
            "line": [r[1] for r in rows],
        }
    )


def fetch_urls(timeout: float, keep_body: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """GET each ``url``; output ``url, status, content, error``.

    A response other than 200, a timeout or a connection error becomes a row
    with that status (null when there was no response) and an error message.
    ``file:`` URLs answer 200 when the file exists and 404 otherwise.  Every
    answer is passed on by itself, so a task holds one body at a time.
    """

    def get(url: str) -> tuple[int | None, bytes | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                status = getattr(response, "status", None) or 200
                body = response.read() if keep_body else None
                if status != 200:
                    return status, None, f"HTTP {status}"
                return 200, body, None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code}: {exc.reason}"
        except urllib.error.URLError as exc:
            if url.startswith("file:") and isinstance(exc.reason, FileNotFoundError | NotADirectoryError):
                return 404, None, "not found"
            return None, None, f"URLError: {exc.reason}"
        except Exception as exc:  # timeouts, resets: recorded per url, the job goes on
            return None, None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for url in pdf["url"]:
                status, body, error = get(url)
                yield pd.DataFrame(
                    {"url": [url], "status": pd.array([status], dtype="Int32"), "content": [body], "error": [error]}
                )

    return run
