"""Raw table layout, readers, the CSV loader and the writers (exports, clustered layouts)."""
