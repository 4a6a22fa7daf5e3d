"""Quality verdicts and toxicity on invented documents: no jump at a group's size, and every distinct text is learned from."""

import random

from loanbook.llm import quality, toxicity


def _text(rng, length=6):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(length - 2, length + 3))) for _ in range(120))


def test_one_more_document_hardly_moves_a_verdict(spark):
    rng = random.Random(6)
    large = [(i, _text(rng), "en", "large") for i in range(600)]
    small = [(1000 + i, _text(rng, 9), "en", "small") for i in range(200)]
    schema = "doc_id long, text string, lang string, source string"
    with_all, without_one = ({r.doc_id: r.distance for r in quality.judge(spark.createDataFrame(large + rows, schema)).collect()}
                             for rows in (small, small[:-1]))
    assert len(with_all) == 800
    for doc_id, distance in without_one.items():
        assert abs(distance - with_all[doc_id]) <= 0.5 + 0.1 * distance


def test_texts_that_share_a_word_are_all_learned_from(spark):
    rng = random.Random(9)
    toxic = [(i, f"extraordinarily {_text(rng)} vileword{"abc"[i % 3]}") for i in range(120)]
    clean = [(1000 + i, f"extraordinarily {_text(rng)}") for i in range(120)]
    copies = [(2000 + i, f"{clean[0][1]} repeatedword") for i in range(60)]
    docs = spark.createDataFrame(toxic + clean + copies, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000 or i >= 2000)) for i, _ in toxic + clean + copies], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert {"vileworda", "vilewordb", "vilewordc"} <= set(model.scores) and "repeatedword" not in model.scores
    assert toxicity.fit(docs.repartition(7), labels.repartition(3)) == model
