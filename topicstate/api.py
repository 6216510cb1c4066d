"""Jobs over a folder of sampler-state tables.

Each function here takes a ``SparkSession`` and the folder holding the stored
tables (``<folder>/<table>.parquet``), plus optional parameters, and returns
the lazy result DataFrame.  They are thin: the work is in ``topicstate.plans``
(query shapes) and ``topicstate.operators`` (reusable DataFrame operators).

``state_table`` names a state table that ``ingest_state_lines(..., store=...)``
keeps; with it, file states are read from there, without removing copies again.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from topicstate.plans import (approx, bundles, changes, consensus, convergence, exports, files, lines, merges, models, neighbors, phrases,
                              runs, streams, topic_relations)
from topicstate.sources.state_store import StoredStateWarehouse
from topicstate.sources.warehouse import StateWarehouse


def _on_folder(plan):
    @functools.wraps(plan)
    def run(spark: SparkSession, folder: str, state_table: str | None = None, **params) -> DataFrame:
        wh = StoredStateWarehouse(spark, folder, state_table) if state_table else StateWarehouse(spark, folder)
        return plan(wh, **params)
    return run


# reading raw lines
ingest_state_lines = _on_folder(lines.ingest_state_lines)
quarantine_state_lines = _on_folder(lines.quarantine_state_lines)
scan_state_strict = _on_folder(lines.scan_state_strict)
strict_scan_failures = _on_folder(lines.strict_scan_failures)
scan_state_quoted = _on_folder(lines.scan_state_quoted)
scan_state_whitespace = _on_folder(lines.scan_state_whitespace)
scan_token_columns = _on_folder(lines.scan_token_columns)
state_file_audit = _on_folder(lines.state_file_audit)

# one snapshot file at a time
deduplicate_state_tokens = _on_folder(files.deduplicate_state_tokens)
document_topic_counts = _on_folder(files.document_topic_counts)
topic_token_counts = _on_folder(files.topic_token_counts)
document_token_counts = _on_folder(files.document_token_counts)
document_topic_weights = _on_folder(files.document_topic_weights)
topic_token_weights = _on_folder(files.topic_token_weights)
token_topic_weights = _on_folder(files.token_topic_weights)
document_token_weights = _on_folder(files.document_token_weights)
pruned_document_topic_weights = _on_folder(files.pruned_document_topic_weights)
pruned_topic_type_weights = _on_folder(files.pruned_topic_type_weights)
encode_tokens = _on_folder(files.encode_tokens)
file_vocabulary = _on_folder(files.file_vocabulary)
top_tokens_per_file = _on_folder(files.top_tokens_per_file)
token_spelling_conflicts = _on_folder(files.token_spelling_conflicts)
document_lengths = _on_folder(files.document_lengths)
topic_phrases = _on_folder(phrases.topic_phrases)
topic_sizes_per_file = _on_folder(files.topic_sizes_per_file)
token_document_frequency = _on_folder(files.token_document_frequency)

# bundles
bundle_state = _on_folder(bundles.bundle_state)
averaged_document_topic_weights = _on_folder(bundles.averaged_document_topic_weights)
averaged_topic_token_weights = _on_folder(bundles.averaged_topic_token_weights)
mean_document_topic_counts = _on_folder(bundles.mean_document_topic_counts)
mean_topic_token_counts = _on_folder(bundles.mean_topic_token_counts)
pooled_document_topic_weights = _on_folder(bundles.pooled_document_topic_weights)
pooled_topic_token_weights = _on_folder(bundles.pooled_topic_token_weights)
bundle_dictionary = _on_folder(bundles.bundle_dictionary)
top_tokens_per_topic = _on_folder(bundles.top_tokens_per_topic)
pruned_averaged_topic_token_weights = _on_folder(bundles.pruned_averaged_topic_token_weights)
indexed_weight_export = _on_folder(bundles.indexed_weight_export)
merge_method_comparison = _on_folder(bundles.merge_method_comparison)
topic_prevalence = _on_folder(bundles.topic_prevalence)
dominant_topic_per_document = _on_folder(bundles.dominant_topic_per_document)
top_documents_per_topic = _on_folder(bundles.top_documents_per_topic)
topic_word_entropy = _on_folder(bundles.topic_word_entropy)
document_topic_entropy = _on_folder(bundles.document_topic_entropy)
topic_token_relevance = _on_folder(bundles.topic_token_relevance)
stopword_candidates = _on_folder(bundles.stopword_candidates)
topic_top_word_overlap = _on_folder(bundles.topic_top_word_overlap)
topic_coherence_npmi = _on_folder(bundles.topic_coherence_npmi)
topic_tree = _on_folder(topic_relations.topic_tree)
consensus_state = _on_folder(consensus.consensus_state)
topic_passages = _on_folder(consensus.topic_passages)
topic_words_by_year = _on_folder(changes.topic_words_by_year)
snapshot_influence = _on_folder(changes.snapshot_influence)

# sampler runs
run_summary = _on_folder(runs.run_summary)
run_document_coverage = _on_folder(runs.run_document_coverage)
run_position_mismatches = _on_folder(runs.run_position_mismatches)
topic_assignment_churn = _on_folder(runs.topic_assignment_churn)
snapshot_weight_drift = _on_folder(runs.snapshot_weight_drift)
snapshot_log_likelihood = _on_folder(runs.snapshot_log_likelihood)
late_loaded_rows = _on_folder(runs.late_loaded_rows)
topic_similarity_across_files = _on_folder(runs.topic_similarity_across_files)
topic_correlation = _on_folder(runs.topic_correlation)
topic_alignment_across_runs = _on_folder(runs.topic_alignment_across_runs)
one_to_one_topic_matching = _on_folder(topic_relations.one_to_one_topic_matching)
run_convergence_report = _on_folder(convergence.run_convergence_report)

# sketches
approx_distinct_tokens_per_topic = _on_folder(approx.approx_distinct_tokens_per_topic)
approx_heavy_tokens = _on_folder(approx.approx_heavy_tokens)
approx_document_length_quantiles = _on_folder(approx.approx_document_length_quantiles)

# exports and stored tables
bundle_standard = _on_folder(exports.bundle_standard)
bundle_extended = _on_folder(exports.bundle_extended)
export_pooled = _on_folder(exports.export_pooled_tables)
combined_weight_tables = _on_folder(exports.averaged_weight_export)
sufficient_statistics_tables = _on_folder(exports.sufficient_statistics_export)
dictionary_tsv_roundtrip = _on_folder(exports.dictionary_roundtrip)
dictionary_upsert = _on_folder(exports.stored_dictionary_upsert)
sufficient_statistics_upsert = _on_folder(exports.stored_sufficient_statistics)
ordered_dictionary_export = _on_folder(exports.ordered_dictionary_export)
state_file_export = _on_folder(exports.state_file_export)
snapshot_file_scan = _on_folder(exports.snapshot_file_scan)

# merges of weights of different origin
merge_weight_tables = _on_folder(merges.merge_weight_tables)
aligned_bundle_weights = _on_folder(merges.aligned_bundle_weights)
topic_trends_by_year = _on_folder(merges.topic_trends_by_year)
bundle_perplexity = _on_folder(merges.bundle_perplexity)

# streams
streaming_state_ingest = _on_folder(streams.streaming_state_ingest)
streaming_topic_counts = _on_folder(streams.streaming_topic_counts)
streaming_hourly_load_counts = _on_folder(streams.streaming_hourly_load_counts)
streaming_token_dictionary = _on_folder(streams.streaming_token_dictionary)
streaming_watermarked_topic_counts = _on_folder(streams.streaming_watermarked_topic_counts)

# nearest documents
document_similarity_topk = _on_folder(neighbors.document_similarity_topk)
approx_document_neighbors = _on_folder(neighbors.approx_document_neighbors)

# models
document_topic_kmeans = _on_folder(models.document_topic_kmeans)
fit_topic_model = _on_folder(models.fit_topic_model)
fold_in_document_topics = _on_folder(models.fold_in_document_topics)
