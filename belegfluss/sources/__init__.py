"""Readers and writers: upload folders, PDF decoding, JSON stores, exports."""
