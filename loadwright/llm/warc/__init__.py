"""Write web pages to WARC 1.1 archives and read them back, reassembling segmented records."""
