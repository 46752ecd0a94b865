"""Store maintenance: migration, deletes and repairs."""
