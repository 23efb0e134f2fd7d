"""Tables and models published in versions, under their name and the tables they come from.

A version is written aside and renamed, so readers never see half of it, and
the newest one replaces those before it for every reader. Each version's name
carries a signature of its input files: data added to or changed in any of them
makes it stale. Earlier versions stay until the folder's owner removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tarmac.session import work_root


def _files(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _files(spark, path)
    return fs.exists(hpath)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it does not exist."""
    fs, hpath = _files(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder to a name that must be free; false if another run has taken it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    (_, old), (_, new) = _files(spark, source), _files(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(old.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(old, new, options)
    except Py4JJavaError as error:
        if exists(spark, target):
            return False
        raise error
    return True


def signature(spark: SparkSession, inputs: list[str], params: str = "") -> str:
    """Changes with any file below the inputs: its name, length or modification time."""
    seen = []
    for path in inputs:
        fs, hpath = _files(spark, path)
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files is not None and files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha256("\n".join([params, *sorted(seen)]).encode()).hexdigest()[:20]


def home(spark: SparkSession, name: str, inputs: list[str]) -> str:
    """The folder that holds all versions of ``name`` for these inputs."""
    key = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:20]
    return f"{work_root(spark)}/tarmac/published/{name}/{key}"


def newest(spark: SparkSession, name: str, inputs: list[str], params: str = "") -> str | None:
    """Path of the newest version, or null if there is none or its input has changed since."""
    root = home(spark, name, inputs)
    versions = sorted(n for n in names(spark, root) if n.startswith("v"))
    if not versions or not versions[-1].endswith(signature(spark, inputs, params)):
        return None
    return f"{root}/{versions[-1]}"


def publish(spark: SparkSession, name: str, inputs: list[str], write: Callable[[str], None], params: str = "") -> str:
    """Let ``write`` fill a new version, make it the newest, and return its path."""
    root, version = home(spark, name, inputs), f"{time.time_ns():020d}-{signature(spark, inputs, params)}"
    aside = f"{root}/writing-{uuid.uuid4().hex}"
    write(aside)
    fs, source = _files(spark, aside)
    if not fs.rename(source, _files(spark, f"{root}/v{version}")[1]):
        raise OSError(f"could not publish {aside}")
    return f"{root}/v{version}"


def load_or_publish(spark: SparkSession, name: str, inputs: list[str], write: Callable[[str], None], params: str = "") -> str:
    """Path of the newest version that is up to date, published first if there is none."""
    return newest(spark, name, inputs, params) or publish(spark, name, inputs, write, params)
