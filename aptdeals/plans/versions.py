"""Tables whose readers see one state or the next, never a mixture.

The data files of a state are written first, in folders that no reader knows
yet. Then a manifest, a small file with the next number, names the folders that
make up the new state. Readers follow the complete manifest with the highest
number, so they change over at once, and a job that stops before writes no
manifest and changes nothing. Data folders never change afterwards: whoever has
opened an earlier state can read it to the end.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class OtherWriter(RuntimeError):
    """Another job published a state in the meantime; read that one and start again."""


class Manifests:
    """The numbered manifests of the table folder `root`. Each holds one JSON object."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self.folder = self._path(f"{root.rstrip('/')}/_manifests")
        self._fs = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts):
        return self._jvm.org.apache.hadoop.fs.Path(*parts)

    def _numbers(self) -> list[int]:
        if not self._fs.exists(self.folder):
            return []
        names = [f.getPath().getName() for f in self._fs.listStatus(self.folder)]
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())

    def _content(self, number: int) -> dict | None:
        """What a manifest says, or None while it is being written."""
        stream = self._fs.open(self._path(self.folder, f"{number:08d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:
            return None
        finally:
            stream.close()

    def current(self) -> tuple[int, dict]:
        """The number and content of the state in force; 0 and {} before the first."""
        for number in reversed(self._numbers()):
            content = self._content(number)
            if content is not None:
                return number, content
        return 0, {}

    def state(self, number: int | None = None) -> dict:
        """The content of one state, by default of the one in force."""
        if number is None:
            return self.current()[1]
        content = self._content(number) if number in self._numbers() else None
        if content is None:
            raise ValueError(f"{self.folder} has no state {number}")
        return content

    def publish(self, content: dict, after: int) -> int:
        """Puts a new state in force, made from state `after`; returns its
        number. Raises `OtherWriter` if that is no longer the one in force."""
        numbers = self._numbers()
        if self.current()[0] != after:
            raise OtherWriter(f"{self.folder}: state {after} is no longer in force")
        number = max(numbers, default=0) + 1
        try:
            # Fails if the file exists, so of two writers only one can take a number.
            out = self._fs.create(self._path(self.folder, f"{number:08d}.json"), False)
        except Py4JJavaError as e:
            if "AlreadyExists" in str(e.java_exception.getClass().getName()):
                raise OtherWriter(f"{self.folder}: another job published state {number}") from e
            raise
        out.write(bytearray(json.dumps(content, ensure_ascii=False, sort_keys=True).encode()))
        out.close()
        return number
