"""Reading and writing tables and the nested feed."""
