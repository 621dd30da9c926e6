"""Jobs that prepare text corpora for training language models.

Every job reads whole texts of a table of documents and returns a DataFrame.
Nothing outside this package depends on it.
"""
