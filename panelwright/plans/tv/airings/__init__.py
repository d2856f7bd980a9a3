"""TV audience reports for programmes, advertising breaks, spots and campaigns."""
