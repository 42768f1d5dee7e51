"""Stage-by-stage pipeline test on a synthetic corpus with injected PII, duplicates and junk."""

import random
from collections import Counter

import corpus_pipeline
from eventlens.llm import bpe
from eventlens.plans.lineage import stored
from tests.llm.corpus import count_values, documents, generate_text
from tests.llm.test_bpe import tiktoken_encoding


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    clean_rows = [
        (i, generate_text(rng, 150), "en", "web" if i % 10 else None)
        for i in range(200)
    ]
    clean_rows += [
        (200, generate_text(rng, 30_000), None, "web"),
        (None, generate_text(rng, 99), "en", "web"),
    ]
    pii_rows = [
        (300 + i, f"{generate_text(rng, 90)} a{i}@mail.example", "en", "mail")
        for i in range(9)
    ]
    duplicate_rows = [
        (400, *clean_rows[1][1:]),
        (401, clean_rows[200][1] + " more", "en", "web"),
        clean_rows[2],
    ]
    junk_rows = [
        (500, None),
        (501, ""),
        (502, "0 1 " * 50),
        (503, "Ξεσκεπάζω την ψυχοφθόρα " * 40),
    ]
    docs_df = documents(spark, clean_rows + pii_rows + duplicate_rows + junk_rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        outputs.append(
            stored(
                stage(spark, outputs[-1] if outputs else docs_df, str(tmp_path)), name
            )
        )
        assert outputs[-1].dtypes == docs_df.dtypes
    filtered, deduplicated, masked, mixed = (
        count_values(df, "doc_id", "text", "lang") for df in outputs
    )

    def count_as_english(rows: list[tuple]) -> Counter:
        return Counter((doc_id, text, "en") for doc_id, text, *_ in rows)

    assert filtered == count_as_english(clean_rows + pii_rows + duplicate_rows)
    assert deduplicated == count_as_english(clean_rows + pii_rows)
    masked_pii_rows = [
        (doc_id, f"{text.rpartition(' ')[0]} [EMAIL]") for doc_id, text, *_ in pii_rows
    ]
    assert masked == count_as_english(clean_rows + masked_pii_rows)
    assert mixed.keys() < masked.keys()
    assert sum(mixed[row] for row in count_as_english(masked_pii_rows)) > 2 * len(
        masked_pii_rows
    )
    assert not outputs[-1].filter("n_chars <> length(text) OR copy <> 'extra'").count()

    encode = tiktoken_encoding(bpe.Vocabulary.load()).encode_ordinary
    tokenized = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in tokenized) == Counter(
        (doc_id, tuple(encode(text))) for doc_id, text, _ in mixed.elements()
    )
