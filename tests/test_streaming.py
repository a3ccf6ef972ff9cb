import datetime as dt
import glob
import json
import threading

from pyspark.sql import functions as F

from newsprism.functions.times import window_start
from newsprism.operators import report as rpt
from newsprism.plans import text_jobs as T


def test_readers_never_meet_half_a_report(spark, tmp_path):
    """A reader polls while the report is published twenty times: each time it is one whole report."""
    path, seen, errors, done = str(tmp_path), [], [], threading.Event()
    publish = rpt.country_publisher(spark, path)

    def articles(k):
        return spark.createDataFrame([(f"r{i}", "e", f"u{k}", float(k), 1) for i in range(5)],
                                     "region string, entity string, url string, sentiment double, "
                                     "mentions bigint")

    def poll():
        while not done.is_set():
            try:
                rows = rpt.published_report(spark, path).collect()
                seen.append((len(rows), len({r["entities"][0]["avg_sentiment"] for r in rows})))
            except Exception as error:
                errors.append(error)

    publish(articles(0))
    reader = threading.Thread(target=poll)
    reader.start()
    for k in range(1, 21):
        publish(articles(k))
    done.set()
    reader.join()
    assert not errors and len(seen) > 3 and set(seen) == {(5, 1)}
