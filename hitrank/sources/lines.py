"""Read web-server log files as a DataFrame of lines.

Spark's text source does the work: it lists files through Hadoop (so globs,
brace alternation and any file-system scheme Hadoop knows work), picks the
codec from the file suffix (``.gz`` is decompressed, other files are read as
they are) and splits large plain files across tasks.  A gzip file cannot be
split and lands in one task, which is why ``spread_lines`` exists.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Hadoop option that makes FTP transfers use passive mode, which works behind
# NAT and firewalls; the default active mode needs an inbound connection.
FTP_PASSIVE = {"fs.ftp.data.connection.mode": "PASSIVE_LOCAL_DATA_CONNECTION_MODE"}

_USERINFO = re.compile(r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]*://)(?P<user>[^:/@\s]*):(?P<password>[^/\s]*)@")


class UnreadableInput(RuntimeError):
    """The log files can't be read or parsed; the message never shows a password."""


def redact(text: str) -> str:
    """Hide the password of every ``scheme://user:password@`` in ``text``."""
    return _USERINFO.sub(lambda m: f"{m['scheme']}{m['user']}:***@", text)


def ftp_logins(paths: Iterable[str]) -> tuple[list[str], dict[str, str]]:
    """``paths`` without the logins of FTP URIs, and the Hadoop options that hold them instead.

    Spark prints paths in plans, logs and the errors of tasks, but hides
    options whose name has "password".  Hadoop takes one login for each host;
    further ones stay in their paths.
    """
    out, options = [], {}
    for path in paths:
        login = _USERINFO.match(path)
        if login and login["scheme"].lower() == "ftp://":
            rest = path[login.end() :]
            host = re.split(r"[:/]", rest, maxsplit=1)[0]
            own = {f"fs.ftp.{name}.{host}": unquote(login[name]) for name in ("user", "password")}
            if all(options.get(key, value) == value for key, value in own.items()):
                options |= own
                path = login["scheme"] + rest
        out.append(path)
    # A file system that Hadoop remembers for the host would keep the login of an earlier read.
    return out, options | {"fs.ftp.impl.disable.cache": "true"} if options else options


def split_paths(paths: str | Iterable[str]) -> list[str]:
    """Split a path string on commas outside braces; lists are split item by item.

    ``a/*,b/{c,d}`` gives ``["a/*", "b/{c,d}"]``: a comma inside braces is glob
    alternation, which Hadoop expands itself.
    """
    items = [paths] if isinstance(paths, str) else list(paths)
    out: list[str] = []
    for item in items:
        depth, start = 0, 0
        for i, ch in enumerate(item):
            if ch == "{":
                depth += 1
            elif ch == "}" and depth:
                depth -= 1
            elif ch == "," and depth == 0:
                out.append(item[start:i])
                start = i + 1
        out.append(item[start:])
    parts = [p.strip() for p in out if p.strip()]
    if not parts:
        raise ValueError("no input path given")
    return parts


def read_lines(
    spark: SparkSession,
    paths: str | Iterable[str],
    partitions: int | None = None,
    fs_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row ``line`` per line of every file named by ``paths``, blank lines included.

    ``paths`` is a file, folder (read recursively), glob, or a comma list of
    them, with any Hadoop scheme (``file://``, ``hdfs://``, ``s3a://``,
    ``ftp://user:password@host/path``).  FTP inputs use passive mode.
    ``fs_options`` are passed to Hadoop for this read only.  With
    ``partitions``, the lines are spread over that many partitions
    (see ``spread_lines``).  FTP passwords go to Hadoop as options and not in
    the paths, so neither plans nor errors of this read or its tasks show them.
    """
    parts = split_paths(paths)
    options = {"recursiveFileLookup": "true"}
    if any(p.lower().startswith("ftp://") for p in parts):
        options.update(FTP_PASSIVE)
    parts, logins = ftp_logins(parts)
    options.update(logins)
    options.update(fs_options or {})
    try:
        df = spark.read.options(**options).text(parts).withColumnRenamed("value", "line")
    except Exception as exc:
        raise UnreadableInput(redact(str(exc))) from None
    if partitions is not None:
        df = spread_lines(df, partitions)
    return df


def spread_lines(df: DataFrame, partitions: int) -> DataFrame:
    """Spread lines over ``partitions`` partitions before parsing; rows are unchanged.

    Parsing is the expensive step, and a gzip file is read by one task however
    large it is, so the lines always move, also when there are many files.
    The round-robin exchange sorts rows first, so a retried task after a lost
    executor receives the same rows.
    """
    if partitions < 1:
        raise ValueError(f"partition count must be at least 1, got {partitions}")
    return df.repartition(partitions)


def spread_to_cores(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Spread lines over every core of the session when the scan gives fewer partitions.

    A small table stored as one file or row group is read by one task; the
    parse after it would then run on one core.  A large table already has
    more scan partitions than the session has cores and is left as it is.
    With ``by`` naming columns that tell rows apart (such as file name and
    line number), rows are hashed on them: a retried task gets the same rows
    without the sort a round-robin spread needs, and only exact copies of a
    row share a key, so no partition is hot.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *by) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a catalog table, ``db.table`` or bare; unknown names raise."""
    return spark.table(name)
