import pytest

from churnscope.llm import blocks, byte_repeats, perplexity, substring


@pytest.mark.parametrize("number", [128, 256])
def test_messages_grow_with_the_number_of_blocks(spark, monkeypatch, number):
    monkeypatch.setattr(blocks, "FAN_OUT", 16)
    taken = spark.sparkContext.accumulator(0)

    def to_all(table, _):
        block = table["block"][0].as_py()
        return blocks.messages((block, shard, 0, b"%d-%d" % (block, shard)) for shard in range(number))

    def back(table):
        names = zip(table["block"].to_pylist(), table["shard"].to_pylist(), table["data"].to_pylist())
        return blocks.messages((block, shard, 1, data + b"!") for block, shard, data in names)

    def check(table, answers):
        block = table["block"][0].as_py()
        assert blocks.received(answers, 1) == {s: b"%d-%d!" % (block, s) for s in range(number)}
        taken.add(1)
        return table.select(["block"])

    documents = spark.range(number).selectExpr("cast(id AS int) AS block")
    asked = blocks.ask(documents, None, to_all, number)
    assert asked.count() <= 16 * number  # one to each shard would be number * number
    assert blocks.conclude(documents, blocks.answer(asked, back, number), check, "block int").count() == number
    assert taken.value == number


def test_operators_give_the_same_in_parcels(spark, documents, monkeypatch):
    docs = documents([f"passage that all documents hold and that goes on for a good hundred bytes or so, word by word {i % 7} {'own ' * i}" for i in range(40)])
    trusted = docs.where("doc_id < 20").select("doc_id")
    runs = [
        lambda: substring.remove_repeats(docs), lambda: byte_repeats.remove_repeats(docs),
        lambda: perplexity.perplexities(docs, trusted, folds=2),
    ]
    direct = [sorted(run().collect()) for run in runs]
    monkeypatch.setattr(blocks, "FAN_OUT", 8)
    assert [sorted(run().collect()) for run in runs] == direct
