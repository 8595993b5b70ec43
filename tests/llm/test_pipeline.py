import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm.corpus import read_table, tokenizer_path
from ledgerloom.llm.queries import PACKING_TOKENIZER
from tests.llm.samples import to_multiset, generate_prose
from tests.llm.test_personal_data import is_private
from tests.llm.test_quality_rules import fails_fixed_rules
from tests.llm.test_simhash import reference_result


def decode_packed_texts(packed_df) -> dict[int, str]:
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    token_ids_by_doc = {}
    for piece in packed_df.orderBy("piece").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_each_stage_transforms_previous_stage_output(
    spark, usual, corpus, corpus_texts, tmp_path
):
    packed_df = corpus_pipeline.run(spark, usual, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == corpus.dtypes for df in stage_dfs)
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    score_filtered, rule_filtered, deduplicated, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    labels = dict(
        read_table(spark, usual, "labels").select("doc_id", "quality").collect()
    )
    assert score_filtered.items() <= corpus_texts.items()
    assert (
        np.mean(
            [(doc_id in score_filtered) == label for doc_id, label in labels.items()]
        )
        > 0.98
    )

    valid_ids = {
        doc_id for doc_id, text in score_filtered.items() if not fails_fixed_rules(text)
    }
    assert rule_filtered.keys() <= valid_ids < score_filtered.keys() and len(
        rule_filtered
    ) > 0.95 * len(valid_ids)

    assert (
        deduplicated.keys()
        == {
            component_id
            for *_, component_id in reference_result(list(rule_filtered.items()))
        }
        < rule_filtered.keys()
    )

    changed_ids = {
        doc_id for doc_id, text in deduplicated.items() if redacted[doc_id] != text
    }
    assert (
        changed_ids
        == {doc_id for doc_id, text in deduplicated.items() if is_private(text)}
        != set()
    )
    assert not any(map(is_private, redacted.values()))

    assert decode_packed_texts(packed_df) == redacted


def test_handles_edge_case_rows_and_empty_tables(spark, odd, no_labels, tmp_path):
    for name, docs_df in ("odd", odd), ("empty", odd.limit(0)):
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        no_labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    texts = decode_packed_texts(corpus_pipeline.run(spark, f"{tmp_path}/odd"))
    assert texts.keys() == {3, 11, 12, None, -(2**62)} and texts[
        12
    ] == generate_prose(1)
    assert not to_multiset(corpus_pipeline.run(spark, f"{tmp_path}/empty"))
