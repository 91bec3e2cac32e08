-- uses: cost_summary
-- swaps: wl_lines for wl_lines_as_delivered, aeris_lines for aeris_lines_as_delivered
-- swaps: eseye_lines for eseye_lines_as_delivered, vodafone_lines for vodafone_lines_as_delivered
SELECT * FROM cost_summary
