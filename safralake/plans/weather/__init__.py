"""Weather jobs: daily files, raw archives, station locations, climate and rainfall audits."""
