from collections import Counter

from tablewright.llm.samples import equal_share, labelled_sample
from tests.llm.cases import empty_documents


def test_repeated_ids_count_once_and_rare_labels_keep_their_rows(spark):
    ids = [*range(500), *[7] * 300]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, "rare" if i < 20 else "common") for i in ids] + [(None, "common"), (30, None)], "doc_id bigint, label string")
    drawn = labelled_sample(docs, labels, 400, "doc_id", "text").collect()
    assert len(drawn) == len({r.text for r in drawn}) == 400
    even = labelled_sample(docs, labels, 100, "doc_id", "text", even=True).collect()
    assert Counter(r.label for r in even) == {"rare": 20, "common": 80}
    assert labelled_sample(empty_documents(spark), labels, 10, "doc_id", "text", even=True).count() == 0


def test_equal_shares():
    for counts, rows, share in (([5, 5], 100, 5), ([1, 50, 50], 41, 20), ([9, 9, 9], 10, 3), ([], 5, 0)):
        assert equal_share(counts, rows) == share
