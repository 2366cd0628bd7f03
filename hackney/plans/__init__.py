"""Jobs and queries: each query function takes a session and a data folder and returns a
lazy DataFrame; each job writes zones and returns what it wrote, read back."""
