"""The coherence of topics ranks their words once, not again for each use."""

from topicstate.plans import bundles as B
from topicstate.sources.warehouse import StateWarehouse


def test_words_are_ranked_once(spark, folder):
    reads = lambda table: table._jdf.queryExecution().analyzed().toString().count("parquet")
    wh = StateWarehouse(spark, folder)
    assert 0 < reads(B.topic_coherence_npmi(wh)) <= 4 * reads(wh.state("doc", "typeindex"))
