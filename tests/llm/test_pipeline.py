from pyspark.sql.functions import lit

import corpus_pipeline
from marketwake.llm.frames import read_table
from marketwake.workspace import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_table

CONFLICTING_COLUMN_NAMES = (
    "score",
    "key",
    "document",
    "fingerprint",
    "component_id",
    "lines",
    "n_dropped",
    "ids",
    "length",
    "a.b",
)


def test_each_stage_processes_previous_stage_output(spark, sample):
    labelled_pdf = read_sample_table(sample, "documents").merge(
        read_sample_table(sample, "labels")
    )
    clean_pdf = labelled_pdf[(labelled_pdf.quality == 1) & (labelled_pdf.toxic == 0)]
    original = (
        clean_pdf.drop_duplicates("text", keep=False).nlargest(1, "n_chars").iloc[0]
    )
    injected_rows = [
        *enumerate(EDGE_CASE_TEXTS, 10_000),
        (20_000, original.text),
        (20_000, original.text),
        (None, "the end of it"),
    ]
    injected_rows += [
        (30_000 + n, (" " * (n + 2)).join(reversed(original.text.split())))
        for n in range(3)
    ]
    injected_df = spark.createDataFrame(injected_rows, "doc_id long, text string")
    docs_df = read_table(spark, sample.dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("own")))

    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample.dir))
        assert docs_df.dtypes == input_dtypes
        stage_outputs[name] = docs_df.toPandas()
        assert (stage_outputs[name][list(CONFLICTING_COLUMN_NAMES)] == "own").all(
            axis=None
        )
    lang_filtered, non_toxic, line_deduped, doc_deduped = stage_outputs.values()

    assert (
        clean_pdf.doc_id.isin(lang_filtered.doc_id).all()
        and not lang_filtered.doc_id.between(10_000, 10_004).any()
    )
    assert clean_pdf.doc_id.isin(non_toxic.doc_id).mean() >= 0.98
    assert (
        labelled_pdf[labelled_pdf.toxic == 1].doc_id.isin(non_toxic.doc_id).mean()
        <= 0.15
    )
    assert (
        len(line_deduped) == len(non_toxic)
        and line_deduped[line_deduped.doc_id == 20_000].n_chars.max()
        < len(original.text) / 10
    )
    assert (
        doc_deduped.doc_id[doc_deduped.doc_id >= 30_000].tolist() == [30_000]
        and doc_deduped.doc_id.is_unique
    )
    pieces_pdf = corpus_pipeline.pack_sequences(spark, docs_df, sample.dir).toPandas()
    assert sorted(pieces_pdf[pieces_pdf.piece == 0].doc_id.fillna(-1)) == sorted(
        doc_deduped.doc_id.fillna(-1)
    )


def test_pipeline_handles_empty_input(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample.dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
