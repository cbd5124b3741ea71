"""tidewire: a Spark-native pipeline for a coded news-event feed.

Ingest the feed's batch archives, enrich events with the text of the articles
they cite, publish versioned tables and compute the dashboard statistics, in
batch or incrementally as batches arrive.
"""
