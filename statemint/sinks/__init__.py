"""Writers for staged statement tables and report outputs."""
