"""lexitide: a Spark-native TF-IDF topic classifier for text in batch and on streams.

Train per-topic term frequencies and an inverted index from a labelled corpus,
validate and decode incoming JSON messages, label each message with its best
topic subject to a minimum topic size, and keep per-topic counts and a
leaderboard that survive restarts.
"""

__version__ = "0.1.0"
