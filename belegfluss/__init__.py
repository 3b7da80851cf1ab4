"""belegfluss: German purchase-invoice extraction, correction learning and
ledger reporting, written as Spark DataFrame operators.

Layout:
    functions/  column expressions (stripping, amounts, dates, rendering)
    operators/  DataFrame -> DataFrame operators (extraction, learning,
                correction, reports, page assembly, evidence)
    sources/    readers and writers (upload folders, PDF decoding, JSON
                stores, JSON Lines and CSV exports)
    plans/      end-to-end flows composed from the operators, and the
                table-folder jobs that run them
    streaming/  Structured Streaming versions of the flows
"""

__version__ = "0.1.0"
