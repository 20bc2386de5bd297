"""Incremental versions of the laboratory extract and the patient summaries.

Laboratory rows arrive as a stream of appended files; the other clinic tables are
static. Progress is recorded in a Structured Streaming checkpoint, and every
write a micro-batch makes is keyed by its batch id, so a batch that is run again
after a stop replaces its own output instead of adding to it.
"""
