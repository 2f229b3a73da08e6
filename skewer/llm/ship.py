"""Give the executors' Python workers this package."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import skewer

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to every worker, once for each application.

    Functions that run in Python workers import it there. Spark serves the
    archive from the driver, so nothing has to be installed on the executors.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.abspath(skewer.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="skewer-"), "skewer_package.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
