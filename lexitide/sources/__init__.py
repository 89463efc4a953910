"""Readers and writers: corpus, stop words, message files and log, stored model."""
