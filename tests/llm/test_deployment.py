import os
import subprocess
import sys

from pyspark import cloudpickle

from marketwake.catalog import get_module_jobs
from marketwake.cli import main
from marketwake.llm import (
    bpe,
    embedding_dedup,
    forest,
    jobs,
    language_id,
    packing,
    quality,
    simhash,
    toxicity,
)
from tests.llm.corpora import documents


def test_executor_code_unpickles_without_package_installed():
    payload = [
        bpe.BytePairCodec,
        packing.ByteLevelTokenizer,
        forest.Forest,
        embedding_dedup.ProductCodes,
    ]
    payload += [
        language_id.LanguageIdentifier,
        toxicity.ToxicityModel,
        quality.QualityClassifier,
        simhash.fuzzy_keys,
    ]
    script = "import pickle, sys; sys.modules['marketwake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(payload),
        check=True,
        timeout=120,
    )


def test_job_runs_from_cli(spark, tmp_path, tokenizer_dir, monkeypatch):
    monkeypatch.delitem(os.environ, "TOKENIZER_DIR")
    documents(spark, ["a"]).write.parquet(f"{tmp_path}/documents.parquet")
    options = ["--tokenizer-dir", tokenizer_dir, "--save", f"{tmp_path}/result"]
    main(["token_round_trip", str(tmp_path), *options], offered=get_module_jobs(jobs))
    assert spark.read.parquet(f"{tmp_path}/result").first().n_tokens == 1
