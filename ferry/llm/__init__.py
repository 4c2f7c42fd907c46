"""Training-data operators on Spark DataFrames: deduplication, language and quality scoring,
decontamination, source mixing, chat formatting and token counting."""
