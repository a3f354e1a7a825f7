"""Readers and writers: export folders, the versioned warehouse and relational databases."""
