"""Readers, the paged API source and the versioned table store."""
