"""Session helpers: a configured local session for tools and tests, and shared work folders."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

#: Settings the library relies on. Naive timestamps are handled as UTC wall-clock time.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "quaycast",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``checkpoint_dir`` is applied only when the cluster does not name one already.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**BASE_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``; all intermediate tables go there."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder and return it."""
    path = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(path)
    return path


#: Session setting naming a run. Unset, each process is its own run.
RUN_SETTING = "spark.quaycast.run"
_PROCESS_RUN = f"p-{uuid.uuid4().hex[:12]}"
_MADE: set[str] = set()


def run_name(spark: SparkSession) -> str:
    return spark.conf.get(RUN_SETTING, "") or _PROCESS_RUN


def named_run(spark: SparkSession) -> bool:
    """True when the session names its run (then nothing is reused from other runs)."""
    return bool(spark.conf.get(RUN_SETTING, "") or "")


def source_digest(source: str) -> str:
    return hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]


def table_digest(spark: SparkSession, paths) -> str:
    """Digest of the tables at ``paths`` as they are now: path, size and modification time of every file.
    Adding, removing or rewriting a file changes it. Read from file listings, not from the rows."""
    h = hashlib.sha1()
    for path in paths:
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        files, found = fs.listFiles(root, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        h.update("\n".join([path, *sorted(found)]).encode())
    return h.hexdigest()[:12]


def work_path(spark: SparkSession, job: str, source: str) -> str:
    """Output location of ``job`` run over ``source`` in this run's own folder of the shared
    folder; re-running the job in the same run replaces its own output."""
    return f"{shared_dir(spark)}/quaycast/runs/{run_name(spark)}/{job}/{source_digest(source)}"


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder of this run."""
    return f"{shared_dir(spark)}/quaycast/runs/{run_name(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _marker(path: str):
    """File system and place of the note beside ``path`` that names the run it belongs to."""
    spark = SparkSession.active()
    folder, name = path.rstrip("/").rsplit("/", 1)
    # A leading dot hides the note from table readers, also inside a partitioned folder.
    note = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.owner")
    return spark, note.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), note


def owns(path: str) -> bool:
    """True when this run, maybe in an earlier process, claimed ``path``."""
    if path.rstrip("/") in _MADE:
        return True
    spark, fs, note = _marker(path)
    if not fs.exists(note):
        return False
    stream = fs.open(note)
    try:
        return bytes(stream.readAllBytes()).decode() == run_name(spark)
    finally:
        stream.close()


def save_mode(path: str) -> str:
    """How to write to ``path``: ``overwrite`` for a folder of this run, else ``errorifexists``, so that a
    write never replaces data that another run made.

    A free path is claimed before anything is written, so a run that stopped half-way can write it again."""
    if owns(path):
        return "overwrite"
    spark, fs, note = _marker(path)
    if not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(path)):
        stream = fs.create(note, False)
        stream.write(bytearray(run_name(spark).encode()))
        stream.close()
        _MADE.add(path.rstrip("/"))
    return "errorifexists"


def path_exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(at)


def publish(spark: SparkSession, notes: str, folder: str) -> None:
    """Leave a note in the folder ``notes`` that the output in ``folder`` is complete and may be read by other runs."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{notes}/{uuid.uuid4().hex}")
    stream = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(path, False)
    stream.write(bytearray(folder.encode()))
    stream.close()


def published(spark: SparkSession, notes: str) -> str | None:
    """A folder that a note in ``notes`` calls complete, or None."""
    path = spark._jvm.org.apache.hadoop.fs.Path(notes)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not fs.exists(path):
        return None
    for note in fs.listStatus(path):
        stream = fs.open(note.getPath())
        try:
            folder = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        if folder and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(folder)):
            return folder
    return None
