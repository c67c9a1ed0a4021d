"""Lake I/O: schemas, table loading, bronze/silver/gold reads and writes, the
shared work folder, and the HTML pass over stored result pages."""
