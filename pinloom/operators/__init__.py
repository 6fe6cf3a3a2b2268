"""DataFrame operators: cleaning profiles, the record contract, grouped summaries, keyed reductions."""
