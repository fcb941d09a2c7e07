"""Corpus preparation for training data: operators over tables of texts and web pages."""
