"""Training-data operators over tables of documents: language, duplicates,
contamination, tokens, personal data, licences, secrets and quality.

Every operator takes a DataFrame with a text column and returns a DataFrame.
:mod:`flightlens.llm.jobs` runs each over the tables of one data folder.
"""
