"""Task code must be serialized by value so it runs on executors that don't have the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import erario
from tests.llm.corpora import make_random_words, text_of, write_corpus

SCRIPT = """
import inspect, sys
from concurrent.futures import ThreadPoolExecutor

def can_import(_):
    import importlib.util
    return importlib.util.find_spec("erario") is not None

root, data_dir = sys.argv[1:]
sys.path.insert(0, root)
import corpus_pipeline
from erario.llm import reports
from erario.session import build_session

java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
settings = {"spark.sql.shuffle.partitions": "2", "spark.driver.extraJavaOptions": java_options}
settings |= {"spark.checkpoint.dir": f"{data_dir}/shared", "spark.driver.memory": "2g"}
spark = build_session("local[4]", settings)
assert not spark.sparkContext.parallelize([0], 1).map(can_import).first()
functions = [function for _, function in inspect.getmembers(reports, inspect.isfunction)]
jobs = [corpus_pipeline.run, *(f for f in functions if list(inspect.signature(f).parameters) == ["spark", "data_dir"])]
with ThreadPoolExecutor(4) as pool:
    print(list(pool.map(lambda job: len(job(spark, data_dir).collect()), jobs)))
"""


def test_reports_and_pipeline_run_without_package_on_executors(tmp_path):
    # The key and email address are synthetic.
    line = text_of(
        make_random_words(40, "shared"),
        ["Zx8Qp2Lm9Vt4Rk7Bn3Hs6Wd1", "someone@example.com"],
    )
    rows = [
        (n, f"{line} {'x' * n}\n{text_of(make_random_words(30, n))}", "en", "a")
        for n in (1, 2)
    ]
    pages = [(n, "https://example.org", line) for n in (1, 2)]
    vectors = [(n, [n / 4] * 16) for n in (1, 2)]
    data_dir = write_corpus(tmp_path, rows, [(1, "not in any text")], pages, vectors)
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(erario.__file__).parents[1]),
        data_dir,
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.splitlines()[-1:] == [str([2] * 14)], result.stderr[-4000:]
